WITH zips AS (
    SELECT left(ca_zip, 5) AS zip
    FROM customer_dim
    JOIN customer_address ON ca_address_sk = c_current_addr_sk
    WHERE c_preferred_cust_flag = 'Y' AND left(ca_zip, 5) IN (SELECT zl_zip FROM small_dims)
    GROUP BY ALL
    HAVING count(*) > 10
)
SELECT s_store_name, sum(ss_net_profit) AS net_profit
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN small_dims ON dim_sk = ss_store_sk
JOIN zips ON left(zip, 2) = left(s_zip, 2)
WHERE d_year = 2002 AND d_qoy = 1
GROUP BY ALL

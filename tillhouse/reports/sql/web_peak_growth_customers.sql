WITH web_years AS (
    SELECT
        ws_bill_customer_sk AS c_customer_sk,
        max(ws_net_paid) FILTER (d_year = 2001) AS web_2001,
        max(ws_net_paid) FILTER (d_year = 2002) AS web_2002
    FROM web_sales
    JOIN date_dim ON d_date_sk = ws_sold_date_sk
    GROUP BY ALL
), store_years AS (
    SELECT
        ss_customer_sk AS c_customer_sk,
        max(ss_net_paid) FILTER (d_year = 2001) AS store_2001,
        max(ss_net_paid) FILTER (d_year = 2002) AS store_2002
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    GROUP BY ALL
)
SELECT c_customer_sk, c_customer_id, c_first_name, c_last_name
FROM customer_dim
JOIN web_years USING (c_customer_sk)
JOIN store_years USING (c_customer_sk)
WHERE web_2001 > 0 AND store_2001 > 0
    AND web_2002 * store_2001 > store_2002 * web_2001

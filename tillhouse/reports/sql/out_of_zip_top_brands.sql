SELECT i_brand_id, i_brand, i_manufact_id, i_manufact, sum(ss_ext_sales_price) AS revenue
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN item ON i_item_sk = ss_item_sk
JOIN small_dims ON dim_sk = ss_store_sk
JOIN customer_dim ON c_customer_sk = ss_customer_sk
JOIN customer_address ON ca_address_sk = c_current_addr_sk
WHERE d_year = 1999 AND d_moy = 11 AND i_manager_id = 7 AND left(ca_zip, 5) <> left(s_zip, 5)
GROUP BY ALL
ORDER BY
    revenue DESC NULLS LAST,
    i_brand NULLS FIRST,
    i_brand_id NULLS FIRST,
    i_manufact_id NULLS FIRST,
    i_manufact NULLS FIRST
LIMIT 100

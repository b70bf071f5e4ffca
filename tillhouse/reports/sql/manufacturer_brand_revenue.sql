SELECT d_year, i_brand_id, i_brand, sum(ss_ext_sales_price) AS revenue
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN item ON i_item_sk = ss_item_sk
WHERE d_moy = 12 AND i_manufact_id = 436
GROUP BY ALL

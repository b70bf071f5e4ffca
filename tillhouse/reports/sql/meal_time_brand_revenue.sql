WITH lines (d_date_sk, second_of_day, i_item_sk, amount) AS (
    SELECT ss_sold_date_sk, ss_sold_time_sk, ss_item_sk, ss_ext_sales_price FROM store_sales
    UNION ALL
    SELECT cs_sold_date_sk, cs_sold_time_sk, cs_item_sk, cs_ext_sales_price FROM catalog_sales
    UNION ALL
    SELECT ws_sold_date_sk, ws_sold_time_sk, ws_item_sk, ws_ext_sales_price FROM web_sales
)
SELECT
    i_brand_id,
    i_brand,
    second_of_day // 3600 AS t_hour,
    second_of_day % 3600 // 60 AS t_minute,
    sum(amount) AS revenue
FROM lines
JOIN date_dim USING (d_date_sk)
JOIN item USING (i_item_sk)
WHERE d_year = 2000 AND d_moy = 12 AND i_manager_id = 1
    AND (second_of_day BETWEEN 21600 AND 32399 OR second_of_day BETWEEN 61200 AND 75599)
GROUP BY ALL

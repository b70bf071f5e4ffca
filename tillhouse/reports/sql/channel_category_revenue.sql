WITH lines (channel, d_date_sk, i_item_sk, amount) AS (
    SELECT 'store', ss_sold_date_sk, ss_item_sk, ss_ext_sales_price FROM store_sales
    UNION ALL
    SELECT 'catalog', cs_sold_date_sk, cs_item_sk, cs_ext_sales_price FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_sold_date_sk, ws_item_sk, ws_ext_sales_price FROM web_sales
)
SELECT channel, d_year, i_category, count(*) AS line_count, sum(amount) AS revenue
FROM lines
JOIN date_dim USING (d_date_sk)
JOIN item USING (i_item_sk)
GROUP BY ALL

WITH lines (channel, column_name, d_date_sk, i_item_sk, amount) AS (
    SELECT 'store', 'ss_addr_sk', ss_sold_date_sk, ss_item_sk, ss_ext_sales_price
    FROM store_sales
    WHERE ss_addr_sk IS NULL
    UNION ALL
    SELECT 'catalog', 'cs_warehouse_sk', cs_sold_date_sk, cs_item_sk, cs_ext_sales_price
    FROM catalog_sales
    WHERE cs_warehouse_sk IS NULL
    UNION ALL
    SELECT 'web', 'ws_web_page_sk', ws_sold_date_sk, ws_item_sk, ws_ext_sales_price
    FROM web_sales
    WHERE ws_web_page_sk IS NULL
)
SELECT channel, d_year, d_qoy, i_category, column_name, count(*) AS line_count, sum(amount) AS sales
FROM lines
JOIN date_dim USING (d_date_sk)
JOIN item USING (i_item_sk)
GROUP BY ALL

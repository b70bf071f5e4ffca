WITH facts (table_name, date_sk, quantity) AS (
    SELECT 'store_sales', ss_sold_date_sk, ss_quantity FROM store_sales
    UNION ALL SELECT 'catalog_sales', cs_sold_date_sk, cs_quantity FROM catalog_sales
    UNION ALL SELECT 'web_sales', ws_sold_date_sk, ws_quantity FROM web_sales
    UNION ALL SELECT 'channel_returns', rt_returned_date_sk, rt_return_quantity FROM channel_returns
    UNION ALL SELECT 'inventory', inv_date_sk, inv_quantity_on_hand FROM inventory
)
SELECT
    table_name,
    d_year,
    d_moy,
    count(*) AS row_count,
    min(date_sk) AS first_date_sk,
    max(date_sk) AS last_date_sk,
    sum(quantity)::BIGINT AS quantity
FROM facts
LEFT JOIN date_dim ON d_date_sk = date_sk AND d_year IS NOT NULL AND d_moy IS NOT NULL
GROUP BY ALL

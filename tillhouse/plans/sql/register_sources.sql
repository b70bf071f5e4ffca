WITH counts (table_name, row_count) AS (
    SELECT 'store_sales', count(*) FROM store_sales
    UNION ALL
    SELECT 'catalog_sales', count(*) FROM catalog_sales
    UNION ALL
    SELECT 'web_sales', count(*) FROM web_sales
    UNION ALL
    SELECT 'channel_returns', count(*) FROM channel_returns
    UNION ALL
    SELECT 'inventory', count(*) FROM inventory
    UNION ALL
    SELECT 'item', count(*) FROM item
    UNION ALL
    SELECT 'date_dim', count(*) FROM date_dim
    UNION ALL
    SELECT 'customer_dim', count(*) FROM customer_dim
    UNION ALL
    SELECT 'customer_address', count(*) FROM customer_address
    UNION ALL
    SELECT 'customer_demographics', count(*) FROM customer_demographics
    UNION ALL
    SELECT 'small_dims', count(*) FROM small_dims
    UNION ALL
    SELECT 'chunk_lines', count(*) FROM chunk_lines
), widths AS (
    SELECT table_name, count(*)::INT AS column_count FROM information_schema.columns GROUP BY ALL
)
SELECT
    unnest(['postgres1', 'postgres2', 'postgres3']) AS source_name,
    table_name,
    row_count,
    column_count
FROM counts
JOIN widths USING (table_name)

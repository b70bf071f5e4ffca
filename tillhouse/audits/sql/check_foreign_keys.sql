WITH declared AS (
    SELECT
        table_name,
        column_name,
        CASE regexp_extract(column_name, '([a-z]+)_sk$', 1)
            WHEN 'date' THEN 'date_dim'
            WHEN 'item' THEN 'item'
            WHEN 'customer' THEN 'customer_dim'
            WHEN 'addr' THEN 'customer_address'
            WHEN 'cdemo' THEN 'customer_demographics'
            ELSE 'small_dims'
        END AS parent_table
    FROM information_schema.columns
    WHERE table_name IN (
            'store_sales', 'catalog_sales', 'web_sales', 'channel_returns', 'inventory',
            'customer_dim'
        )
        AND suffix(column_name, '_sk')
        AND NOT suffix(column_name, '_time_sk')
        AND column_name NOT IN ('c_customer_sk', 'c_last_review_date_sk')
), used (column_name, key) AS (
    FROM (SELECT COLUMNS('_sk$')::BIGINT FROM store_sales)
        UNPIVOT INCLUDE NULLS (key FOR name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT COLUMNS('_sk$')::BIGINT FROM catalog_sales)
        UNPIVOT INCLUDE NULLS (key FOR name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT COLUMNS('_sk$')::BIGINT FROM web_sales)
        UNPIVOT INCLUDE NULLS (key FOR name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT COLUMNS('_sk$')::BIGINT FROM channel_returns)
        UNPIVOT INCLUDE NULLS (key FOR name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT COLUMNS('_sk$')::BIGINT FROM inventory)
        UNPIVOT INCLUDE NULLS (key FOR name IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT COLUMNS('_sk$')::BIGINT FROM customer_dim)
        UNPIVOT INCLUDE NULLS (key FOR name IN (COLUMNS(*)))
), known (parent_table, key) AS (
    SELECT 'date_dim', d_date_sk FROM date_dim
    UNION ALL
    SELECT 'item', i_item_sk FROM item
    UNION ALL
    SELECT 'customer_dim', c_customer_sk FROM customer_dim
    UNION ALL
    SELECT 'customer_address', ca_address_sk FROM customer_address
    UNION ALL
    SELECT 'customer_demographics', cd_demo_sk FROM customer_demographics
    UNION ALL
    SELECT 'small_dims', dim_sk FROM small_dims
)
SELECT
    table_name,
    declared.column_name,
    declared.parent_table,
    count(used.column_name) - count(used.key) AS null_rows,
    count(used.key) FILTER (known.key IS NULL) AS orphan_rows,
    count(DISTINCT used.key) FILTER (known.key IS NULL) AS orphan_keys
FROM declared
LEFT JOIN used ON used.column_name = declared.column_name
LEFT JOIN known ON known.parent_table = declared.parent_table AND known.key = used.key
GROUP BY ALL

WITH keys (table_name, complete, n) AS (
    SELECT
        'store_sales',
        ss_item_sk IS NOT NULL AND ss_ticket_number IS NOT NULL,
        count(*)
    FROM store_sales
    GROUP BY ss_item_sk, ss_ticket_number
    UNION ALL
    SELECT
        'catalog_sales',
        cs_item_sk IS NOT NULL AND cs_order_number IS NOT NULL,
        count(*)
    FROM catalog_sales
    GROUP BY cs_item_sk, cs_order_number
    UNION ALL
    SELECT
        'web_sales',
        ws_item_sk IS NOT NULL AND ws_order_number IS NOT NULL,
        count(*)
    FROM web_sales
    GROUP BY ws_item_sk, ws_order_number
    UNION ALL
    SELECT
        'channel_returns',
        rt_channel IS NOT NULL AND rt_item_sk IS NOT NULL AND rt_order_number IS NOT NULL,
        count(*)
    FROM channel_returns
    GROUP BY rt_channel, rt_item_sk, rt_order_number
    UNION ALL
    SELECT
        'inventory',
        inv_date_sk IS NOT NULL AND inv_item_sk IS NOT NULL AND inv_warehouse_sk IS NOT NULL,
        count(*)
    FROM inventory
    GROUP BY inv_date_sk, inv_item_sk, inv_warehouse_sk
    UNION ALL
    SELECT
        'item',
        i_item_sk IS NOT NULL,
        count(*)
    FROM item
    GROUP BY i_item_sk
    UNION ALL
    SELECT
        'date_dim',
        d_date_sk IS NOT NULL,
        count(*)
    FROM date_dim
    GROUP BY d_date_sk
    UNION ALL
    SELECT
        'customer_dim',
        c_customer_sk IS NOT NULL,
        count(*)
    FROM customer_dim
    GROUP BY c_customer_sk
    UNION ALL
    SELECT
        'customer_address',
        ca_address_sk IS NOT NULL,
        count(*)
    FROM customer_address
    GROUP BY ca_address_sk
    UNION ALL
    SELECT
        'customer_demographics',
        cd_demo_sk IS NOT NULL,
        count(*)
    FROM customer_demographics
    GROUP BY cd_demo_sk
    UNION ALL
    SELECT
        'small_dims',
        dim_sk IS NOT NULL,
        count(*)
    FROM small_dims
    GROUP BY dim_sk
), checked (table_name) AS (
    VALUES
        ('store_sales'),
        ('catalog_sales'),
        ('web_sales'),
        ('channel_returns'),
        ('inventory'),
        ('item'),
        ('date_dim'),
        ('customer_dim'),
        ('customer_address'),
        ('customer_demographics'),
        ('small_dims')
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (complete AND n > 1) AS repeated_keys,
    coalesce(sum(n - 1) FILTER (complete), 0)::BIGINT AS surplus_rows
FROM checked
LEFT JOIN keys USING (table_name)
GROUP BY ALL

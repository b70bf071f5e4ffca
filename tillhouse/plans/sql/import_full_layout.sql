WITH kinds AS (
    FROM (VALUES
        ('store', 'store', 'store'),
        ('warehouse', 'warehouse', 'warehouse'),
        ('call_center', 'call_center', 'call_center'),
        ('web_site', 'web_site', 'web_site'),
        ('web_page', 'web_page', 'web_page'),
        ('catalog_page', 'catalog_page', 'catalog_page'),
        ('ship_mode', 'ship_mode', 'ship_mode'),
        ('reason', 'reason', 'reason'),
        ('promotion', 'promotion', 'promo'),
        ('household', 'household_demographics', 'hdemo')
    ) AS listed (dim_kind, table_name, word)
),
parents (word, value) AS (
    SELECT word, dim_sk FROM small_dims JOIN kinds USING (dim_kind)
    UNION ALL SELECT 'date', d_date_sk FROM date_dim
    UNION ALL SELECT 'time', range FROM range(86400)
    UNION ALL SELECT 'item', i_item_sk FROM item
    UNION ALL SELECT 'customer', c_customer_sk FROM customer_dim
    UNION ALL SELECT 'addr', ca_address_sk FROM customer_address
    UNION ALL SELECT 'cdemo', cd_demo_sk FROM customer_demographics
),
referring AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *
    FROM (
        SELECT 'store_sales' AS table_name, [ss_item_sk, ss_ticket_number] AS key, *
        FROM store_sales
        UNION ALL BY NAME
        SELECT 'catalog_sales' AS table_name, [cs_item_sk, cs_order_number] AS key, *
        FROM catalog_sales
        UNION ALL BY NAME
        SELECT 'web_sales' AS table_name, [ws_item_sk, ws_order_number] AS key, * FROM web_sales
        UNION ALL BY NAME
        SELECT rt_channel || '_returns' AS table_name, [rt_item_sk, rt_order_number] AS key, *
        FROM channel_returns
        WHERE rt_channel IN ('store', 'catalog', 'web')
        UNION ALL BY NAME
        SELECT 'inventory' AS table_name, [inv_date_sk, inv_item_sk, inv_warehouse_sk] AS key, *
        FROM inventory
        UNION ALL BY NAME
        SELECT 'customer' AS table_name, [c_customer_sk] AS key, * EXCLUDE (c_last_review_date_sk)
        FROM customer_dim
    )
),
used AS (
    SELECT id, word, value
    FROM (UNPIVOT (SELECT id, table_name, COLUMNS('_sk$') FROM referring) ON COLUMNS('_sk$'))
    JOIN (
        SELECT word FROM kinds
        UNION ALL SELECT unnest(['date', 'time', 'item', 'customer', 'addr', 'cdemo'])
    ) ON ends_with(name, '_' || word || '_sk')
    WHERE NOT regexp_matches(
        table_name || '.' || name,
        'store_returns.rt_(refunded|call|catalog|web|ship|warehouse)'
        || '|catalog_returns.rt_(store|web)|web_returns.rt_(store|call|catalog|ship|warehouse)'
    )
),
orphans AS (
    SELECT DISTINCT id FROM used ANTI JOIN parents USING (word, value)
),
figures AS (
    SELECT
        table_name,
        count(*) AS row_count,
        count(*) - count(DISTINCT key) AS surplus_rows,
        count(orphans.id) AS orphan_rows,
        sum(rt_return_amt) AS returned,
        sum(rt_store_credit) AS credited
    FROM referring
    LEFT JOIN orphans ON orphans.id = referring.id
    GROUP BY table_name
    UNION ALL BY NAME
    FROM (
        SELECT table_name, count(dim_sk) AS row_count
        FROM kinds LEFT JOIN small_dims USING (dim_kind) GROUP BY table_name
        UNION ALL SELECT 'item', count(*) FROM item
        UNION ALL SELECT 'date_dim', count(*) FROM date_dim
        UNION ALL SELECT 'customer_address', count(*) FROM customer_address
        UNION ALL SELECT 'customer_demographics', count(*) FROM customer_demographics
        UNION ALL
        SELECT 'income_band', count(DISTINCT [ib_lower_bound, ib_upper_bound])
        FROM small_dims
        WHERE dim_kind = 'household' AND coalesce(ib_lower_bound, ib_upper_bound) IS NOT NULL
        UNION ALL SELECT 'time_dim', 86400
        UNION ALL SELECT 'dbgen_version', 1
        UNION ALL
        SELECT unnest([
            'store_sales', 'catalog_sales', 'web_sales', 'store_returns', 'catalog_returns',
            'web_returns', 'inventory', 'customer'
        ]), 0
    )
)
SELECT
    table_name,
    sum(row_count)::BIGINT AS row_count,
    coalesce(sum(surplus_rows), 0)::BIGINT AS surplus_rows,
    coalesce(sum(orphan_rows), 0)::BIGINT AS orphan_rows,
    sum(returned)::DECIMAL(38, 2) AS returned,
    sum(credited)::DECIMAL(38, 2) AS credited
FROM figures
GROUP BY table_name

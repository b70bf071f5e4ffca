WITH levels AS (
    SELECT
        bit_count(grouping(i_category, i_class))::INT AS level,
        i_category,
        i_class,
        (100 * sum(ss_net_profit))::BIGINT
            / nullif(100 * sum(ss_ext_sales_price), 0)::BIGINT AS gross_margin
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    JOIN item ON i_item_sk = ss_item_sk
    JOIN small_dims ON dim_sk = ss_store_sk
    WHERE d_year = 2000 AND s_state = 'TN'
    GROUP BY ROLLUP (i_category, i_class)
    HAVING count(*) > 0
)
SELECT *, rank() OVER siblings::INT AS rank_within_parent
FROM levels
WINDOW siblings AS (
    PARTITION BY level, if(level = 0, i_category, NULL) ORDER BY gross_margin NULLS FIRST
)

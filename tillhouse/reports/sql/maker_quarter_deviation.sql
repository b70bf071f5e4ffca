WITH ranges (categories, classes, brands) AS (
    VALUES
        (
            ['Books', 'Children', 'Electronics'],
            ['personal', 'portable', 'reference', 'self-help'],
            [
                'scholaramalgamalg #14', 'scholaramalgamalg #7', 'scholaramalgamalg #9',
                'exportiunivamalg #9'
            ]
        ),
        (
            ['Women', 'Music', 'Men'],
            ['accessories', 'classical', 'fragrances', 'pants'],
            ['amalgimporto #1', 'edu packscholar #1', 'exportiimporto #1', 'importoamalg #1']
        )
), sums AS (
    SELECT
        i_manufact_id,
        d_qoy,
        sum(ss_sales_price) AS sum_sales
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    JOIN item ON i_item_sk = ss_item_sk
    JOIN small_dims ON dim_sk = ss_store_sk
    SEMI JOIN ranges
        ON list_contains(categories, i_category) AND list_contains(classes, i_class)
        AND list_contains(brands, i_brand)
    WHERE d_month_seq BETWEEN 1212 AND 1223
    GROUP BY ALL
), totalled AS (
    SELECT *, sum(sum_sales) OVER series AS total, count(sum_sales) OVER series AS n
    FROM sums
    WINDOW series AS (PARTITION BY i_manufact_id)
)
SELECT * EXCLUDE (total, n), (100 * total)::DOUBLE / (100 * n) AS avg_quarterly_sales
FROM totalled
WHERE total > 0 AND 10 * abs(sum_sales * n - total) > total
ORDER BY
    (100 * total)::BIGINT / n NULLS FIRST,
    sum_sales NULLS FIRST,
    i_manufact_id NULLS FIRST,
    d_qoy NULLS FIRST
LIMIT 100

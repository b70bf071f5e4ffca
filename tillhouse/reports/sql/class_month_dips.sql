WITH ranges (categories, classes) AS (
    VALUES
        (['Home', 'Books', 'Electronics'], ['wallpaper', 'parenting', 'musical']),
        (['Shoes', 'Jewelry', 'Men'], ['womens', 'birdal', 'pants'])
), sums AS (
    SELECT
        i_category,
        i_class,
        i_brand,
        s_store_name,
        s_company_name,
        d_moy,
        sum(ss_sales_price) AS sum_sales
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    JOIN item ON i_item_sk = ss_item_sk
    JOIN small_dims ON dim_sk = ss_store_sk
    SEMI JOIN ranges
        ON list_contains(categories, i_category) AND list_contains(classes, i_class)
    WHERE d_year = 2000
    GROUP BY ALL
), totalled AS (
    SELECT *, sum(sum_sales) OVER series AS total, count(sum_sales) OVER series AS n
    FROM sums
    WINDOW series AS (PARTITION BY i_category, i_brand, s_store_name, s_company_name)
)
SELECT * EXCLUDE (total, n), (100 * total)::DOUBLE / (100 * n) AS avg_monthly_sales
FROM totalled
WHERE total > 0 AND 10 * abs(sum_sales * n - total) > total
ORDER BY
    (100 * (sum_sales * n - total))::BIGINT / n NULLS FIRST,
    s_store_name NULLS FIRST,
    i_category NULLS FIRST,
    i_class NULLS FIRST,
    i_brand NULLS FIRST,
    s_company_name NULLS FIRST,
    d_moy NULLS FIRST
LIMIT 100

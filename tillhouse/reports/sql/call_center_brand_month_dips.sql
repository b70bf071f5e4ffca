WITH months AS (
    SELECT
        i_category,
        i_brand,
        cc_name,
        d_year,
        d_moy,
        sum(cs_sales_price) AS sum_sales
    FROM catalog_sales
    JOIN date_dim ON d_date_sk = cs_sold_date_sk
    JOIN item ON i_item_sk = cs_item_sk
    JOIN small_dims ON dim_sk = cs_call_center_sk
    WHERE d_year = 2000 OR [d_year, d_moy] IN ([1999, 12], [2001, 1])
    GROUP BY ALL
), numbered AS (
    SELECT
        *,
        row_number() OVER (series ORDER BY d_year, d_moy NULLS FIRST) AS step,
        sum(sum_sales) FILTER (d_year = 2000) OVER series AS total,
        count(sum_sales) FILTER (d_year = 2000) OVER series AS n
    FROM months
    WINDOW series AS (PARTITION BY i_category, i_brand, cc_name)
)
SELECT
    i_category,
    i_brand,
    cc_name,
    dip.d_moy,
    dip.d_year,
    (100 * dip.total)::DOUBLE / (100 * dip.n) AS avg_monthly_sales,
    dip.sum_sales,
    earlier.sum_sales AS prev_sales,
    later.sum_sales AS next_sales
FROM numbered dip
JOIN numbered earlier USING (i_category, i_brand, cc_name)
JOIN numbered later USING (i_category, i_brand, cc_name)
WHERE earlier.step = dip.step - 1 AND later.step = dip.step + 1 AND dip.d_year = 2000
    AND dip.total > 0 AND 10 * abs(dip.sum_sales * dip.n - dip.total) > dip.total
ORDER BY
    (100 * (dip.sum_sales * dip.n - dip.total))::BIGINT / dip.n NULLS FIRST,
    next_sales NULLS FIRST,
    i_category NULLS FIRST,
    i_brand NULLS FIRST,
    cc_name NULLS FIRST,
    dip.d_moy NULLS FIRST
LIMIT 100

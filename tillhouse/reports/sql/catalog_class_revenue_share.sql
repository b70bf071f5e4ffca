WITH revenues AS (
    SELECT
        i_item_id,
        i_item_desc,
        i_category,
        i_class,
        i_current_price,
        sum(cs_ext_sales_price) AS revenue
    FROM catalog_sales
    JOIN date_dim ON d_date_sk = cs_sold_date_sk
    JOIN item ON i_item_sk = cs_item_sk
    WHERE d_date BETWEEN DATE '2001-01-12' AND DATE '2001-02-11'
        AND i_category IN ('Jewelry', 'Sports', 'Books')
    GROUP BY ALL
)
SELECT
    *,
    (10000 * revenue)::DOUBLE
        / nullif(100 * sum(revenue) OVER (PARTITION BY i_class), 0) AS revenue_pct
FROM revenues

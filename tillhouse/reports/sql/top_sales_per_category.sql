WITH levels AS (
    SELECT
        bit_count(grouping(
            i_category, i_class, i_brand, i_product_name, d_year, d_qoy, d_moy, s_store_id
        ))::INT AS level,
        i_category,
        i_class,
        i_brand,
        i_product_name,
        d_year,
        d_qoy,
        d_moy,
        s_store_id,
        coalesce(sum(ss_sales_price * ss_quantity), 0) AS sales
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    JOIN item ON i_item_sk = ss_item_sk
    JOIN small_dims ON dim_sk = ss_store_sk
    WHERE d_month_seq BETWEEN 1212 AND 1223
    GROUP BY ROLLUP (
        i_category, i_class, i_brand, i_product_name, d_year, d_qoy, d_moy, s_store_id
    )
    HAVING count(*) > 0
)
SELECT *, rank() OVER (PARTITION BY i_category ORDER BY sales DESC)::INT AS sales_rank
FROM levels
QUALIFY sales_rank <= 100

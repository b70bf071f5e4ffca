WITH revenues AS (
    SELECT ss_store_sk, ss_item_sk, sum(ss_sales_price) AS revenue
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    WHERE d_month_seq BETWEEN 1212 AND 1223
    GROUP BY ALL
), slow AS (
    SELECT *
    FROM revenues
    WINDOW store AS (PARTITION BY ss_store_sk)
    QUALIFY 10 * revenue * count(revenue) OVER store <= sum(revenue) OVER store
)
SELECT
    ss_store_sk,
    ss_item_sk,
    s_store_name,
    i_item_desc,
    revenue,
    i_current_price,
    i_wholesale_cost,
    i_brand
FROM slow
JOIN small_dims ON dim_sk = ss_store_sk
JOIN item ON i_item_sk = ss_item_sk

WITH lines AS (
    SELECT w_state, i_item_id, d_date, cs_sales_price - coalesce(rt_refunded_cash, 0) AS net
    FROM catalog_sales
    JOIN date_dim ON d_date_sk = cs_sold_date_sk
    JOIN item ON i_item_sk = cs_item_sk
    JOIN small_dims ON dim_sk = cs_warehouse_sk
    LEFT JOIN channel_returns
        ON rt_channel = 'catalog' AND rt_item_sk = cs_item_sk AND rt_order_number = cs_order_number
    WHERE d_date BETWEEN DATE '1998-03-09' AND DATE '1998-05-08'
        AND i_current_price BETWEEN 0.99 AND 1.49
)
SELECT
    w_state,
    i_item_id,
    coalesce(sum(net) FILTER (d_date < DATE '1998-04-08'), 0) AS sales_before,
    coalesce(sum(net) FILTER (d_date >= DATE '1998-04-08'), 0) AS sales_after
FROM lines
GROUP BY ALL

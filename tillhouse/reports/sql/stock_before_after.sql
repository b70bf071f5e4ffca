SELECT
    w_warehouse_name,
    i_item_id,
    coalesce(sum(inv_quantity_on_hand) FILTER (d_date < '1998-04-08'), 0)::BIGINT AS stock_before,
    coalesce(sum(inv_quantity_on_hand) FILTER (d_date >= '1998-04-08'), 0)::BIGINT AS stock_after
FROM inventory
JOIN date_dim ON d_date_sk = inv_date_sk
JOIN item ON i_item_sk = inv_item_sk
JOIN small_dims ON dim_sk = inv_warehouse_sk
WHERE d_date BETWEEN DATE '1998-03-09' AND DATE '1998-05-08'
    AND i_current_price BETWEEN 0.99 AND 1.49
GROUP BY ALL
HAVING stock_before > 0 AND 6 * stock_after BETWEEN 4 * stock_before AND 9 * stock_before

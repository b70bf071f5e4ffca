WITH lines (channel, i_item_sk, order_number, d_date_sk, quantity, amount) AS (
    SELECT 'store', ss_item_sk, ss_ticket_number, ss_sold_date_sk, ss_quantity, ss_ext_sales_price
    FROM store_sales
    UNION ALL
    SELECT 'catalog', cs_item_sk, cs_order_number, cs_sold_date_sk, cs_quantity, cs_ext_sales_price
    FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_item_sk, ws_order_number, ws_sold_date_sk, ws_quantity, ws_ext_sales_price
    FROM web_sales
), nets AS (
    SELECT DISTINCT
        d_year,
        i_brand_id,
        i_class_id,
        i_category_id,
        i_manufact_id,
        quantity - coalesce(rt_return_quantity, 0) AS quantity,
        amount - coalesce(rt_return_amt, 0) AS amount
    FROM lines
    JOIN date_dim USING (d_date_sk)
    JOIN item USING (i_item_sk)
    LEFT JOIN channel_returns
        ON rt_channel = channel AND rt_item_sk = i_item_sk AND rt_order_number = order_number
    WHERE i_category = 'Sports'
), years AS (
    SELECT * EXCLUDE (quantity, amount), sum(quantity)::BIGINT AS quantity, sum(amount) AS amount
    FROM nets
    GROUP BY ALL
)
SELECT
    i_brand_id,
    i_class_id,
    i_category_id,
    i_manufact_id,
    prev.quantity AS prev_quantity,
    curr.quantity AS curr_quantity,
    curr.quantity - prev.quantity AS quantity_diff,
    curr.amount - prev.amount AS amount_diff
FROM years prev
JOIN years curr USING (i_brand_id, i_class_id, i_category_id, i_manufact_id)
WHERE prev.d_year = 2001 AND curr.d_year = 2002
    AND 10 * curr.quantity::HUGEINT * prev.quantity < 9 * prev.quantity::HUGEINT * prev.quantity
ORDER BY
    quantity_diff NULLS FIRST,
    amount_diff NULLS FIRST,
    i_brand_id NULLS FIRST,
    i_class_id NULLS FIRST,
    i_category_id NULLS FIRST,
    i_manufact_id NULLS FIRST
LIMIT 100

SELECT
    ss_customer_sk,
    sum((ss_quantity - coalesce(rt_return_quantity, 0)) * ss_sales_price) AS net_sales
FROM store_sales
JOIN channel_returns
    ON rt_channel = 'store' AND rt_item_sk = ss_item_sk AND rt_order_number = ss_ticket_number
JOIN small_dims ON dim_sk = rt_reason_sk
WHERE r_reason_desc = 'Did not like the warranty'
GROUP BY ALL
ORDER BY
    net_sales NULLS FIRST,
    ss_customer_sk NULLS FIRST
LIMIT 100

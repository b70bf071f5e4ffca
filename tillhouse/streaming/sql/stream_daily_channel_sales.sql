WITH lines (channel, item_sk, order_number, d_date_sk, units, amount, gain) AS (
    SELECT
        'store', ss_item_sk, ss_ticket_number, ss_sold_date_sk,
        ss_quantity, ss_ext_sales_price, ss_net_profit
    FROM store_sales
    UNION
    SELECT
        'catalog', cs_item_sk, cs_order_number, cs_sold_date_sk,
        cs_quantity, cs_ext_sales_price, cs_net_profit
    FROM catalog_sales
    UNION
    SELECT
        'web', ws_item_sk, ws_order_number, ws_sold_date_sk,
        ws_quantity, ws_ext_sales_price, ws_net_profit
    FROM web_sales
)
SELECT
    channel,
    d_date,
    count(*) AS line_count,
    sum(units)::BIGINT AS quantity,
    sum(amount) AS revenue,
    sum(gain) AS net_profit
FROM lines
LEFT JOIN date_dim USING (d_date_sk)
GROUP BY ALL

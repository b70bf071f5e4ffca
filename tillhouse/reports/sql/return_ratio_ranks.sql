WITH lines (channel, item_sk, order_number, d_date_sk, quantity, paid, profit) AS (
    SELECT
        'store', ss_item_sk, ss_ticket_number, ss_sold_date_sk,
        ss_quantity, ss_net_paid, ss_net_profit
    FROM store_sales
    UNION ALL
    SELECT
        'catalog', cs_item_sk, cs_order_number, cs_sold_date_sk,
        cs_quantity, cs_net_paid, cs_net_profit
    FROM catalog_sales
    UNION ALL
    SELECT
        'web', ws_item_sk, ws_order_number, ws_sold_date_sk,
        ws_quantity, ws_net_paid, ws_net_profit
    FROM web_sales
), items AS (
    SELECT
        channel,
        item_sk,
        coalesce(sum(rt_return_quantity), 0) / sum(quantity) AS return_ratio,
        (100 * sum(rt_return_amt))::BIGINT / (100 * sum(paid))::BIGINT AS money_ratio
    FROM lines
    JOIN date_dim USING (d_date_sk)
    JOIN channel_returns
        ON rt_channel = channel AND rt_item_sk = item_sk AND rt_order_number = order_number
    WHERE d_year = 2000 AND d_moy = 12 AND rt_return_amt > 10000
        AND profit > 1 AND paid > 0 AND quantity > 0
    GROUP BY ALL
)
SELECT
    channel,
    item_sk,
    return_ratio,
    rank() OVER (PARTITION BY channel ORDER BY return_ratio)::INT AS return_rank,
    rank() OVER (PARTITION BY channel ORDER BY money_ratio)::INT AS currency_rank
FROM items
QUALIFY return_rank <= 10 OR currency_rank <= 10

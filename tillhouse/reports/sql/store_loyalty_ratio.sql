WITH store_kept AS (
    SELECT
        ss_item_sk AS item_sk,
        ss_customer_sk AS customer_sk,
        sum(ss_quantity)::BIGINT AS quantity,
        sum(ss_wholesale_cost) AS cost,
        sum(ss_sales_price) AS price
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    ANTI JOIN channel_returns
        ON rt_channel = 'store' AND rt_item_sk = ss_item_sk AND rt_order_number = ss_ticket_number
    WHERE d_year = 2000
    GROUP BY ALL
), catalog_kept AS (
    SELECT
        cs_item_sk AS item_sk,
        cs_bill_customer_sk AS customer_sk,
        sum(cs_quantity)::BIGINT AS quantity,
        sum(cs_wholesale_cost) AS cost,
        sum(cs_sales_price) AS price
    FROM catalog_sales
    JOIN date_dim ON d_date_sk = cs_sold_date_sk
    ANTI JOIN channel_returns
        ON rt_channel = 'catalog' AND rt_item_sk = cs_item_sk AND rt_order_number = cs_order_number
    WHERE d_year = 2000
    GROUP BY ALL
), web_kept AS (
    SELECT
        ws_item_sk AS item_sk,
        ws_bill_customer_sk AS customer_sk,
        sum(ws_quantity)::BIGINT AS quantity,
        sum(ws_wholesale_cost) AS cost,
        sum(ws_sales_price) AS price
    FROM web_sales
    JOIN date_dim ON d_date_sk = ws_sold_date_sk
    ANTI JOIN channel_returns
        ON rt_channel = 'web' AND rt_item_sk = ws_item_sk AND rt_order_number = ws_order_number
    WHERE d_year = 2000
    GROUP BY ALL
), compared AS (
    SELECT
        s.*,
        coalesce(c.quantity, 0) + coalesce(w.quantity, 0) AS other,
        coalesce(c.cost, 0) + coalesce(w.cost, 0) AS other_cost,
        coalesce(c.price, 0) + coalesce(w.price, 0) AS other_price
    FROM store_kept s
    LEFT JOIN catalog_kept c USING (item_sk, customer_sk)
    LEFT JOIN web_kept w USING (item_sk, customer_sk)
    WHERE c.quantity > 0 OR w.quantity > 0
)
SELECT
    item_sk AS ss_item_sk,
    customer_sk AS ss_customer_sk,
    2000 AS d_year,
    0.01::DECIMAL(38,2) * sign(quantity) * sign(other)
        * ((200 * abs(quantity) + abs(other)) // nullif(2 * abs(other), 0))::BIGINT AS ratio,
    quantity AS store_quantity,
    cost AS store_wholesale_cost,
    price AS store_sales_price,
    other AS other_quantity,
    other_cost AS other_wholesale_cost,
    other_price AS other_sales_price
FROM compared

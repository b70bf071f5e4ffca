WITH lines AS (
    SELECT ss_item_sk AS i_item_sk, ss_hdemo_sk, (100 * ss_net_profit)::BIGINT AS cents
    FROM store_sales
    WHERE ss_store_sk = 2
), baseline AS (
    SELECT sum(cents) AS base_cents, count(cents) AS base_lines FROM lines WHERE ss_hdemo_sk IS NULL
), items AS (
    SELECT i_item_sk, sum(cents) AS item_cents, count(cents) AS item_lines FROM lines GROUP BY ALL
), ranked AS (
    SELECT
        i_item_sk,
        rank() OVER (ORDER BY item_cents / item_lines) AS from_bottom,
        rank() OVER (ORDER BY item_cents / item_lines DESC) AS from_top
    FROM items
    JOIN baseline ON 10 * item_cents * base_lines > 9 * base_cents * item_lines
), products AS (
    SELECT * FROM ranked JOIN item USING (i_item_sk)
)
SELECT
    low.i_item_sk AS low_item_sk,
    high.i_item_sk AS high_item_sk,
    low.from_bottom::INT AS item_rank,
    low.i_product_name AS low_product_name,
    high.i_product_name AS high_product_name
FROM products low
JOIN products high ON high.from_top = low.from_bottom
WHERE low.from_bottom <= 10

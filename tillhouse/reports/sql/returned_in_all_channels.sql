WITH items AS (
    SELECT
        i_item_id,
        sum(rt_return_quantity) FILTER (rt_channel = 'store')::BIGINT AS store_quantity,
        sum(rt_return_quantity) FILTER (rt_channel = 'catalog')::BIGINT AS catalog_quantity,
        sum(rt_return_quantity) FILTER (rt_channel = 'web')::BIGINT AS web_quantity,
        store_quantity + catalog_quantity + web_quantity AS total
    FROM channel_returns
    JOIN date_dim ON d_date_sk = rt_returned_date_sk
    JOIN item ON i_item_sk = rt_item_sk
    WHERE rt_channel IN ('store', 'catalog', 'web') AND d_week_seq IN (
        SELECT d_week_seq FROM date_dim WHERE d_date IN ('1998-01-02', '1998-10-15', '1998-11-10')
    )
    GROUP BY i_item_id
    HAVING count(DISTINCT rt_channel) = 3
)
SELECT
    i_item_id,
    store_quantity,
    100 * store_quantity / nullif(3 * total, 0) AS store_dev,
    catalog_quantity,
    100 * catalog_quantity / nullif(3 * total, 0) AS catalog_dev,
    web_quantity,
    100 * web_quantity / nullif(3 * total, 0) AS web_dev,
    total / 3 AS average
FROM items

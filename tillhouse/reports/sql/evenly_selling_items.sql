WITH lines (channel, d_date_sk, i_item_sk, amount) AS (
    SELECT 'store', ss_sold_date_sk, ss_item_sk, ss_ext_sales_price FROM store_sales
    UNION ALL
    SELECT 'catalog', cs_sold_date_sk, cs_item_sk, cs_ext_sales_price FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_sold_date_sk, ws_item_sk, ws_ext_sales_price FROM web_sales
), revenues AS (
    SELECT i_item_id, channel, sum(amount) AS revenue
    FROM lines
    JOIN date_dim USING (d_date_sk)
    JOIN item USING (i_item_sk)
    WHERE d_week_seq IN (SELECT d_week_seq FROM date_dim WHERE d_date = DATE '1998-02-19')
    GROUP BY ALL
), even AS (
    SELECT i_item_id
    FROM revenues a
    JOIN revenues b USING (i_item_id)
    WHERE a.channel <> b.channel AND 10 * a.revenue BETWEEN 9 * b.revenue AND 11 * b.revenue
    GROUP BY ALL
    HAVING count(*) = 6
)
SELECT
    i_item_id,
    sum(revenue) FILTER (channel = 'store') AS store_revenue,
    (30000 * store_revenue)::DOUBLE / nullif(100 * sum(revenue), 0) AS store_pct,
    sum(revenue) FILTER (channel = 'catalog') AS catalog_revenue,
    (30000 * catalog_revenue)::DOUBLE / nullif(100 * sum(revenue), 0) AS catalog_pct,
    sum(revenue) FILTER (channel = 'web') AS web_revenue,
    (30000 * web_revenue)::DOUBLE / nullif(100 * sum(revenue), 0) AS web_pct,
    sum(100 * revenue)::DOUBLE / 300 AS average
FROM revenues
SEMI JOIN even USING (i_item_id)
GROUP BY i_item_id

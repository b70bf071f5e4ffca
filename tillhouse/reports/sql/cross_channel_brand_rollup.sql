WITH lines (channel, d_date_sk, i_item_sk, worth) AS (
    SELECT 'store', ss_sold_date_sk, ss_item_sk, ss_quantity * ss_list_price FROM store_sales
    UNION ALL
    SELECT 'catalog', cs_sold_date_sk, cs_item_sk, cs_quantity * cs_list_price FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_sold_date_sk, ws_item_sk, ws_quantity * ws_list_price FROM web_sales
), dated AS (
    SELECT * FROM lines JOIN date_dim USING (d_date_sk) LEFT JOIN item USING (i_item_sk)
), shared AS (
    SELECT i_brand_id, i_class_id, i_category_id
    FROM dated
    WHERE d_year BETWEEN 1998 AND 2000
    GROUP BY ALL
    HAVING count(DISTINCT channel) = 3
), typical AS (
    SELECT sum(worth) AS all_worth, count(worth) AS all_lines
    FROM dated
    WHERE d_year BETWEEN 1998 AND 2000
), november AS (
    SELECT channel, i_brand_id, i_class_id, i_category_id, sum(worth) AS worth, count(*) AS n
    FROM dated
    JOIN shared USING (i_brand_id, i_class_id, i_category_id)
    WHERE d_year = 2000 AND d_moy = 11
    GROUP BY ALL
)
SELECT
    bit_count(grouping(channel, i_brand_id, i_class_id, i_category_id))::INT AS level,
    channel,
    i_brand_id,
    i_class_id,
    i_category_id,
    sum(worth) AS sales,
    sum(n)::BIGINT AS line_count
FROM november
JOIN typical ON worth * all_lines > all_worth
GROUP BY ROLLUP (channel, i_brand_id, i_class_id, i_category_id)
HAVING count(*) > 0

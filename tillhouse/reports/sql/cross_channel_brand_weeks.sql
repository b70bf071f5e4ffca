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
), ty AS (
    SELECT i_brand_id, i_class_id, i_category_id, sum(worth) AS ty_sales, count(*) AS ty_lines
    FROM dated
    WHERE channel = 'store' AND d_week_seq IN (
        SELECT d_week_seq FROM date_dim WHERE d_year = 1999 AND d_moy = 12 AND d_dom = 16
    )
    GROUP BY ALL
), ly AS (
    SELECT i_brand_id, i_class_id, i_category_id, sum(worth) AS ly_sales, count(*) AS ly_lines
    FROM dated
    WHERE channel = 'store' AND d_week_seq IN (
        SELECT d_week_seq FROM date_dim WHERE d_year = 1998 AND d_moy = 12 AND d_dom = 16
    )
    GROUP BY ALL
)
SELECT i_brand_id, i_class_id, i_category_id, ty_sales, ty_lines, ly_sales, ly_lines
FROM shared
JOIN ty USING (i_brand_id, i_class_id, i_category_id)
JOIN ly USING (i_brand_id, i_class_id, i_category_id)
JOIN typical ON ty_sales * all_lines > all_worth AND ly_sales * all_lines > all_worth

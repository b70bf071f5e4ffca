WITH lines (channel, d_date_sk, c_customer_sk) AS (
    SELECT 'store', ss_sold_date_sk, ss_customer_sk FROM store_sales
    UNION ALL
    SELECT 'catalog', cs_sold_date_sk, cs_bill_customer_sk FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_sold_date_sk, ws_bill_customer_sk FROM web_sales
), visits AS (
    SELECT channel, c_last_name, c_first_name, d_date
    FROM lines
    JOIN date_dim USING (d_date_sk)
    JOIN customer_dim USING (c_customer_sk)
    WHERE d_month_seq BETWEEN 1212 AND 1223
)
SELECT count(*) AS customer_days
FROM (
    SELECT * EXCLUDE (channel) FROM visits WHERE channel = 'store'
    INTERSECT
    SELECT * EXCLUDE (channel) FROM visits WHERE channel = 'catalog'
    INTERSECT
    SELECT * EXCLUDE (channel) FROM visits WHERE channel = 'web'
)

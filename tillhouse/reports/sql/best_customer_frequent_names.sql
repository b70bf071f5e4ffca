WITH frequent AS (
    SELECT i_item_sk
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    JOIN item ON i_item_sk = ss_item_sk
    WHERE d_year BETWEEN 1999 AND 2002
    GROUP BY i_item_sk, d_date
    HAVING count(*) > 4
), spending AS (
    SELECT
        c_customer_sk,
        sum(ss_quantity * ss_sales_price) AS lifetime,
        sum(ss_quantity * ss_sales_price) FILTER (d_year BETWEEN 1999 AND 2002) AS recent
    FROM store_sales
    JOIN customer_dim ON c_customer_sk = ss_customer_sk
    LEFT JOIN date_dim ON d_date_sk = ss_sold_date_sk
    GROUP BY ALL
), best AS (
    SELECT c_customer_sk FROM spending QUALIFY 100 * lifetime > 95 * max(recent) OVER ()
), lines (channel, d_date_sk, i_item_sk, c_customer_sk, worth) AS (
    SELECT 'catalog', cs_sold_date_sk, cs_item_sk, cs_bill_customer_sk, cs_quantity * cs_list_price
    FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_sold_date_sk, ws_item_sk, ws_bill_customer_sk, ws_quantity * ws_list_price
    FROM web_sales
)
SELECT channel, c_last_name, c_first_name, sum(worth) AS sales
FROM lines
JOIN date_dim USING (d_date_sk)
JOIN customer_dim USING (c_customer_sk)
SEMI JOIN best USING (c_customer_sk)
SEMI JOIN frequent USING (i_item_sk)
WHERE d_year = 1999 AND d_moy = 1
GROUP BY ALL

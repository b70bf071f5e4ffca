WITH web AS (
    SELECT
        ws_item_sk AS item_sk,
        d_date,
        sum(sum(ws_sales_price)) OVER (PARTITION BY ws_item_sk ORDER BY d_date) AS web_running
    FROM web_sales
    JOIN date_dim ON d_date_sk = ws_sold_date_sk
    WHERE d_month_seq BETWEEN 1212 AND 1223 AND d_date IS NOT NULL
    GROUP BY ws_item_sk, d_date
), store AS (
    SELECT
        ss_item_sk AS item_sk,
        d_date,
        sum(sum(ss_sales_price)) OVER (PARTITION BY ss_item_sk ORDER BY d_date) AS store_running
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    WHERE d_month_seq BETWEEN 1212 AND 1223 AND d_date IS NOT NULL
    GROUP BY ss_item_sk, d_date
)
SELECT
    *,
    max(web_running) OVER so_far AS web_cumulative,
    max(store_running) OVER so_far AS store_cumulative
FROM web
FULL JOIN store USING (item_sk, d_date)
WINDOW so_far AS (PARTITION BY item_sk ORDER BY d_date)
QUALIFY web_cumulative > store_cumulative

WITH web AS (
    SELECT
        ca_county,
        sum(ws_ext_sales_price) FILTER (d_qoy = 1) AS q1,
        sum(ws_ext_sales_price) FILTER (d_qoy = 2) AS q2,
        sum(ws_ext_sales_price) FILTER (d_qoy = 3) AS q3
    FROM web_sales
    JOIN date_dim ON d_date_sk = ws_sold_date_sk
    JOIN customer_address ON ca_address_sk = ws_bill_addr_sk
    WHERE d_year = 2000
    GROUP BY ALL
    HAVING q1 > 0 AND q2 > 0
), store AS (
    SELECT
        ca_county,
        sum(ss_ext_sales_price) FILTER (d_qoy = 1) AS q1,
        sum(ss_ext_sales_price) FILTER (d_qoy = 2) AS q2,
        sum(ss_ext_sales_price) FILTER (d_qoy = 3) AS q3
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    JOIN customer_address ON ca_address_sk = ss_addr_sk
    WHERE d_year = 2000
    GROUP BY ALL
    HAVING q1 > 0 AND q2 > 0
)
SELECT
    ca_county,
    2000 AS d_year,
    (100 * web.q2)::DOUBLE / (100 * web.q1) AS web_q1_q2,
    (100 * store.q2)::DOUBLE / (100 * store.q1) AS store_q1_q2,
    (100 * web.q3)::DOUBLE / (100 * web.q2) AS web_q2_q3,
    (100 * store.q3)::DOUBLE / (100 * store.q2) AS store_q2_q3
FROM web
JOIN store USING (ca_county)
WHERE web.q2 * store.q1 > store.q2 * web.q1 AND web.q3 * store.q2 > store.q3 * web.q2

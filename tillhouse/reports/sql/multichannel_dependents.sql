WITH visits AS (
    SELECT channel, customer_sk
    FROM (
        SELECT 'store' AS channel, ss_customer_sk AS customer_sk, ss_sold_date_sk AS d_date_sk
        FROM store_sales
        UNION ALL
        SELECT 'catalog', cs_ship_customer_sk, cs_sold_date_sk FROM catalog_sales
        UNION ALL
        SELECT 'web', ws_bill_customer_sk, ws_sold_date_sk FROM web_sales
    )
    JOIN date_dim USING (d_date_sk)
    WHERE d_year = 1999 AND d_qoy < 4 AND customer_sk IS NOT NULL
)
SELECT
    ca_state,
    cd_gender,
    cd_marital_status,
    cd_dep_count,
    cd_dep_employed_count,
    cd_dep_college_count,
    count(*) AS customer_count,
    avg(cd_dep_count) AS dep_avg,
    max(cd_dep_count) AS dep_max,
    sum(cd_dep_count)::BIGINT AS dep_sum,
    avg(cd_dep_employed_count) AS employed_avg,
    max(cd_dep_employed_count) AS employed_max,
    sum(cd_dep_employed_count)::BIGINT AS employed_sum,
    avg(cd_dep_college_count) AS college_avg,
    max(cd_dep_college_count) AS college_max,
    sum(cd_dep_college_count)::BIGINT AS college_sum
FROM customer_dim
JOIN customer_address ON ca_address_sk = c_current_addr_sk
JOIN customer_demographics ON cd_demo_sk = c_current_cdemo_sk
WHERE c_customer_sk IN (SELECT customer_sk FROM visits WHERE channel = 'store')
    AND c_customer_sk IN (SELECT customer_sk FROM visits WHERE channel <> 'store')
GROUP BY ALL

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
    WHERE d_year = 2002 AND d_moy BETWEEN 4 AND 7 AND customer_sk IS NOT NULL
)
SELECT
    cd_gender,
    cd_marital_status,
    cd_education_status,
    cd_purchase_estimate,
    cd_credit_rating,
    cd_dep_count,
    cd_dep_employed_count,
    cd_dep_college_count,
    count(*) AS customer_count
FROM customer_dim
JOIN customer_address ON ca_address_sk = c_current_addr_sk
JOIN customer_demographics ON cd_demo_sk = c_current_cdemo_sk
WHERE c_customer_sk IN (SELECT customer_sk FROM visits WHERE channel = 'store')
    AND c_customer_sk IN (SELECT customer_sk FROM visits WHERE channel <> 'store')
    AND ca_county IN (
        'Walker County', 'Richland County', 'Gaines County', 'Douglas County', 'Dona Ana County'
    )
GROUP BY ALL

WITH buyer_bands (marital_status, education, min_price, max_price) AS (
    VALUES
        ('M', '4 yr Degree', 100, 150),
        ('D', 'Primary', 50, 100),
        ('U', 'Advanced Degree', 150, 200)
), region_bands (states, min_profit, max_profit) AS (
    VALUES
        (['KY', 'GA', 'NM'], 0, 2000),
        (['MT', 'OR', 'IN'], 150, 3000),
        (['WI', 'MO', 'WV'], 50, 25000)
)
SELECT sum(ss_quantity)::BIGINT AS quantity
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN small_dims ON dim_sk = ss_store_sk
JOIN customer_demographics ON cd_demo_sk = ss_cdemo_sk
JOIN customer_address ON ca_address_sk = ss_addr_sk
SEMI JOIN buyer_bands
    ON marital_status = cd_marital_status AND education = cd_education_status
    AND ss_sales_price BETWEEN min_price AND max_price
SEMI JOIN region_bands
    ON list_contains(states, ca_state) AND ss_net_profit BETWEEN min_profit AND max_profit
WHERE d_year = 1998 AND ca_country = 'United States'

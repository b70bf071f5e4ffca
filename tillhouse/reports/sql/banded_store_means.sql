WITH buyer_bands (marital_status, education, dependents, min_price, max_price) AS (
    VALUES
        ('D', '2 yr Degree', 3, 100, 150),
        ('S', 'Secondary', 1, 50, 100),
        ('W', 'Advanced Degree', 1, 150, 200)
), region_bands (states, min_profit, max_profit) AS (
    VALUES
        (['CO', 'IL', 'MN'], 100, 200),
        (['OH', 'MT', 'NM'], 150, 300),
        (['TX', 'MO', 'MI'], 50, 250)
)
SELECT
    avg(ss_quantity) AS avg_quantity,
    sum(100 * ss_ext_sales_price)::DOUBLE
        / (100 * count(ss_ext_sales_price)) AS avg_ext_sales_price,
    sum(100 * ss_ext_wholesale_cost)::DOUBLE
        / (100 * count(ss_ext_wholesale_cost)) AS avg_ext_wholesale_cost,
    sum(ss_ext_wholesale_cost) AS sum_ext_wholesale_cost
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN small_dims store ON store.dim_sk = ss_store_sk
JOIN small_dims household ON household.dim_sk = ss_hdemo_sk
JOIN customer_demographics ON cd_demo_sk = ss_cdemo_sk
JOIN customer_address ON ca_address_sk = ss_addr_sk
SEMI JOIN buyer_bands
    ON marital_status = cd_marital_status AND education = cd_education_status
    AND dependents = household.hd_dep_count
    AND ss_sales_price BETWEEN min_price AND max_price
SEMI JOIN region_bands
    ON list_contains(states, ca_state) AND ss_net_profit BETWEEN min_profit AND max_profit
WHERE d_year = 2001 AND ca_country = 'United States'

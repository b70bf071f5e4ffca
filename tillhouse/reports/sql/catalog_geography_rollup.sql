SELECT
    bit_count(grouping(i_item_id, ca_country, ca_state, ca_county))::INT AS level,
    i_item_id,
    ca_country,
    ca_state,
    ca_county,
    avg(cs_quantity) AS avg_quantity,
    avg(cs_list_price) AS avg_list_price,
    avg(cs_coupon_amt) AS avg_coupon_amt,
    avg(cs_sales_price) AS avg_sales_price,
    avg(cs_net_profit) AS avg_net_profit,
    avg(c_birth_year) AS avg_birth_year,
    avg(cd_dep_count) AS avg_dep_count
FROM catalog_sales
JOIN date_dim ON d_date_sk = cs_sold_date_sk
JOIN item ON i_item_sk = cs_item_sk
JOIN customer_demographics ON cd_demo_sk = cs_bill_cdemo_sk
JOIN customer_dim ON c_customer_sk = cs_bill_customer_sk
JOIN customer_address ON ca_address_sk = c_current_addr_sk
WHERE d_year = 2001 AND cd_gender = 'M' AND cd_education_status = 'College'
    AND c_birth_month IN (1, 4, 5, 9, 10, 12)
    AND c_current_cdemo_sk IN (SELECT cd_demo_sk FROM customer_demographics)
    AND ca_state IN ('ND', 'WI', 'AL', 'NC', 'OK', 'MS', 'TN')
GROUP BY ROLLUP (i_item_id, ca_country, ca_state, ca_county)
HAVING count(*) > 0

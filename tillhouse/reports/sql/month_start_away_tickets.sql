SELECT
    ss_ticket_number,
    c_customer_sk,
    ss_addr_sk,
    c_last_name,
    c_first_name,
    home.ca_city AS home_city,
    bought.ca_city AS bought_city,
    sum(ss_ext_sales_price) AS extended_price,
    sum(ss_ext_tax) AS extended_tax,
    sum(ss_ext_list_price) AS list_price
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN small_dims store ON store.dim_sk = ss_store_sk
JOIN small_dims household ON household.dim_sk = ss_hdemo_sk
JOIN customer_dim ON c_customer_sk = ss_customer_sk
JOIN customer_address home ON home.ca_address_sk = c_current_addr_sk
JOIN customer_address bought ON bought.ca_address_sk = ss_addr_sk
WHERE d_year BETWEEN 1999 AND 2001 AND d_dom IN (1, 2)
    AND store.s_city IN ('Midway', 'Fairview')
    AND (household.hd_dep_count = 5 OR household.hd_vehicle_count = 3)
    AND home.ca_city <> bought.ca_city
GROUP BY ALL

SELECT
    ss_ticket_number,
    c_customer_sk,
    c_last_name,
    c_first_name,
    c_salutation,
    c_preferred_cust_flag,
    count(*) AS line_count
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN small_dims store ON store.dim_sk = ss_store_sk
JOIN small_dims household ON household.dim_sk = ss_hdemo_sk
JOIN customer_dim ON c_customer_sk = ss_customer_sk
WHERE d_year BETWEEN 1998 AND 2000 AND (d_dom BETWEEN 1 AND 3 OR d_dom BETWEEN 25 AND 28)
    AND store.s_county = 'Williamson County'
    AND household.hd_buy_potential IN ('>10000', 'Unknown')
    AND household.hd_vehicle_count > 0
    AND household.hd_dep_count > 1.2 * household.hd_vehicle_count
GROUP BY ALL
HAVING line_count BETWEEN 15 AND 20

SELECT
    ss_ticket_number,
    c_customer_sk,
    ss_addr_sk,
    store.s_city,
    c_last_name,
    c_first_name,
    left(store.s_city, 30) AS city,
    sum(ss_coupon_amt) AS coupon_amt,
    sum(ss_net_profit) AS net_profit
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN small_dims store ON store.dim_sk = ss_store_sk
JOIN small_dims household ON household.dim_sk = ss_hdemo_sk
JOIN customer_dim ON c_customer_sk = ss_customer_sk
WHERE d_year BETWEEN 1998 AND 2000 AND d_dow = 1
    AND store.s_number_employees BETWEEN 200 AND 295
    AND (household.hd_dep_count = 8 OR household.hd_vehicle_count > 0)
GROUP BY ALL

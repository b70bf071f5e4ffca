SELECT
    c_customer_sk,
    c_customer_id,
    concat(c_last_name, ', ', c_first_name) AS customer_name,
    count(*) AS return_count
FROM customer_dim
JOIN customer_address ON ca_address_sk = c_current_addr_sk
JOIN customer_demographics ON cd_demo_sk = c_current_cdemo_sk
JOIN small_dims ON dim_sk = c_current_hdemo_sk
JOIN channel_returns ON rt_channel = 'store' AND rt_returning_cdemo_sk = cd_demo_sk
WHERE ca_city = 'Hopewell' AND ib_lower_bound >= 32287 AND ib_upper_bound <= 82287
GROUP BY ALL

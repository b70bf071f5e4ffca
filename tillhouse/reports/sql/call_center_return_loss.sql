SELECT
    center.cc_call_center_id,
    center.cc_name,
    center.cc_manager,
    cd_marital_status,
    cd_education_status,
    sum(rt_net_loss) AS return_loss
FROM channel_returns
JOIN date_dim ON d_date_sk = rt_returned_date_sk
JOIN small_dims center ON center.dim_sk = rt_call_center_sk
JOIN customer_dim ON c_customer_sk = rt_returning_customer_sk
JOIN customer_address ON ca_address_sk = c_current_addr_sk
JOIN customer_demographics ON cd_demo_sk = c_current_cdemo_sk
JOIN small_dims household ON household.dim_sk = c_current_hdemo_sk
SEMI JOIN (VALUES ('M', 'Unknown'), ('W', 'Advanced Degree')) profiles (marital_status, education)
    ON marital_status = cd_marital_status AND education = cd_education_status
WHERE rt_channel = 'catalog' AND d_year = 1999 AND d_moy = 11
    AND starts_with(household.hd_buy_potential, '0-500') AND ca_gmt_offset = -7
GROUP BY ALL

SELECT
    i_item_id,
    avg(ss_quantity) AS avg_quantity,
    avg(ss_list_price) AS avg_list_price,
    avg(ss_coupon_amt) AS avg_coupon_amt,
    avg(ss_sales_price) AS avg_sales_price
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN item ON i_item_sk = ss_item_sk
JOIN customer_demographics ON cd_demo_sk = ss_cdemo_sk
JOIN small_dims ON dim_sk = ss_promo_sk
WHERE d_year = 1998
    AND cd_gender = 'F' AND cd_marital_status = 'W' AND cd_education_status = 'Primary'
    AND 'N' IN (p_channel_email, p_channel_event)
GROUP BY ALL

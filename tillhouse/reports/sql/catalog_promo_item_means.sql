SELECT
    i_item_id,
    avg(cs_quantity) AS avg_quantity,
    avg(cs_list_price) AS avg_list_price,
    avg(cs_coupon_amt) AS avg_coupon_amt,
    avg(cs_sales_price) AS avg_sales_price
FROM catalog_sales
JOIN date_dim ON d_date_sk = cs_sold_date_sk
JOIN item ON i_item_sk = cs_item_sk
JOIN customer_demographics ON cd_demo_sk = cs_bill_cdemo_sk
JOIN small_dims ON dim_sk = cs_promo_sk
WHERE d_year = 1998
    AND cd_gender = 'F' AND cd_marital_status = 'W' AND cd_education_status = 'Primary'
    AND 'N' IN (p_channel_email, p_channel_event)
GROUP BY ALL

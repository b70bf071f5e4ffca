SELECT
    s_store_name,
    s_company_id,
    s_street_number,
    s_street_name,
    s_street_type,
    s_suite_number,
    s_city,
    s_county,
    s_state,
    s_zip,
    count(*) FILTER (rt_returned_date_sk - ss_sold_date_sk <= 30) AS days_30,
    count(*) FILTER (rt_returned_date_sk - ss_sold_date_sk BETWEEN 31 AND 60) AS days_31_60,
    count(*) FILTER (rt_returned_date_sk - ss_sold_date_sk BETWEEN 61 AND 90) AS days_61_90,
    count(*) FILTER (rt_returned_date_sk - ss_sold_date_sk BETWEEN 91 AND 120) AS days_91_120,
    count(*) FILTER (rt_returned_date_sk - ss_sold_date_sk > 120) AS days_over_120
FROM store_sales
JOIN channel_returns
    ON rt_channel = 'store' AND rt_item_sk = ss_item_sk AND rt_order_number = ss_ticket_number
    AND rt_returning_customer_sk = ss_customer_sk
JOIN date_dim ON d_date_sk = rt_returned_date_sk
JOIN small_dims ON dim_sk = ss_store_sk
WHERE d_year = 2000 AND d_moy = 9 AND ss_sold_date_sk IN (SELECT d_date_sk FROM date_dim)
GROUP BY ALL

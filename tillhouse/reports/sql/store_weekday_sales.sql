SELECT
    s_store_name,
    s_store_id,
    sum(ss_sales_price) FILTER (d_day_name = 'Sunday') AS sun_sales,
    sum(ss_sales_price) FILTER (d_day_name = 'Monday') AS mon_sales,
    sum(ss_sales_price) FILTER (d_day_name = 'Tuesday') AS tue_sales,
    sum(ss_sales_price) FILTER (d_day_name = 'Wednesday') AS wed_sales,
    sum(ss_sales_price) FILTER (d_day_name = 'Thursday') AS thu_sales,
    sum(ss_sales_price) FILTER (d_day_name = 'Friday') AS fri_sales,
    sum(ss_sales_price) FILTER (d_day_name = 'Saturday') AS sat_sales
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN small_dims ON dim_sk = ss_store_sk
WHERE d_year = 1998 AND s_gmt_offset = -5
GROUP BY ALL

WITH weeks AS (
    SELECT
        ss_store_sk,
        s_store_id,
        s_store_name,
        d_week_seq,
        sum(ss_sales_price) FILTER (d_day_name = 'Sunday') AS sun,
        sum(ss_sales_price) FILTER (d_day_name = 'Monday') AS mon,
        sum(ss_sales_price) FILTER (d_day_name = 'Tuesday') AS tue,
        sum(ss_sales_price) FILTER (d_day_name = 'Wednesday') AS wed,
        sum(ss_sales_price) FILTER (d_day_name = 'Thursday') AS thu,
        sum(ss_sales_price) FILTER (d_day_name = 'Friday') AS fri,
        sum(ss_sales_price) FILTER (d_day_name = 'Saturday') AS sat
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    JOIN small_dims ON dim_sk = ss_store_sk
    GROUP BY ALL
)
SELECT
    a.ss_store_sk AS store_sk,
    b.ss_store_sk AS later_store_sk,
    a.d_week_seq,
    a.s_store_id,
    a.s_store_name,
    (100 * a.sun)::DOUBLE / nullif(100.0 * b.sun, 0) AS sun_ratio,
    (100 * a.mon)::DOUBLE / nullif(100.0 * b.mon, 0) AS mon_ratio,
    (100 * a.tue)::DOUBLE / nullif(100.0 * b.tue, 0) AS tue_ratio,
    (100 * a.wed)::DOUBLE / nullif(100.0 * b.wed, 0) AS wed_ratio,
    (100 * a.thu)::DOUBLE / nullif(100.0 * b.thu, 0) AS thu_ratio,
    (100 * a.fri)::DOUBLE / nullif(100.0 * b.fri, 0) AS fri_ratio,
    (100 * a.sat)::DOUBLE / nullif(100.0 * b.sat, 0) AS sat_ratio
FROM weeks a
JOIN weeks b ON b.s_store_id = a.s_store_id AND b.d_week_seq = a.d_week_seq + 52
WHERE a.d_week_seq IN (SELECT d_week_seq FROM date_dim WHERE d_month_seq BETWEEN 1185 AND 1196)
    AND b.d_week_seq IN (SELECT d_week_seq FROM date_dim WHERE d_month_seq BETWEEN 1197 AND 1208)

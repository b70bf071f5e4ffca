WITH lines AS (
    SELECT ws_sold_date_sk AS d_date_sk, (ws_ext_sales_price * 100)::BIGINT AS cents
    FROM web_sales
    UNION ALL
    SELECT cs_sold_date_sk AS d_date_sk, (cs_ext_sales_price * 100)::BIGINT AS cents
    FROM catalog_sales
), weeks AS (
    SELECT
        d_week_seq,
        sum(cents) FILTER (d_day_name = 'Sunday') AS sun,
        sum(cents) FILTER (d_day_name = 'Monday') AS mon,
        sum(cents) FILTER (d_day_name = 'Tuesday') AS tue,
        sum(cents) FILTER (d_day_name = 'Wednesday') AS wed,
        sum(cents) FILTER (d_day_name = 'Thursday') AS thu,
        sum(cents) FILTER (d_day_name = 'Friday') AS fri,
        sum(cents) FILTER (d_day_name = 'Saturday') AS sat
    FROM lines
    JOIN date_dim USING (d_date_sk)
    GROUP BY ALL
)
SELECT
    a.d_week_seq,
    0.01::DECIMAL(38,2) * sign(a.sun) * sign(b.sun)
        * ((200 * abs(a.sun) + abs(b.sun)) // nullif(2 * abs(b.sun), 0))::BIGINT AS sun_ratio,
    0.01::DECIMAL(38,2) * sign(a.mon) * sign(b.mon)
        * ((200 * abs(a.mon) + abs(b.mon)) // nullif(2 * abs(b.mon), 0))::BIGINT AS mon_ratio,
    0.01::DECIMAL(38,2) * sign(a.tue) * sign(b.tue)
        * ((200 * abs(a.tue) + abs(b.tue)) // nullif(2 * abs(b.tue), 0))::BIGINT AS tue_ratio,
    0.01::DECIMAL(38,2) * sign(a.wed) * sign(b.wed)
        * ((200 * abs(a.wed) + abs(b.wed)) // nullif(2 * abs(b.wed), 0))::BIGINT AS wed_ratio,
    0.01::DECIMAL(38,2) * sign(a.thu) * sign(b.thu)
        * ((200 * abs(a.thu) + abs(b.thu)) // nullif(2 * abs(b.thu), 0))::BIGINT AS thu_ratio,
    0.01::DECIMAL(38,2) * sign(a.fri) * sign(b.fri)
        * ((200 * abs(a.fri) + abs(b.fri)) // nullif(2 * abs(b.fri), 0))::BIGINT AS fri_ratio,
    0.01::DECIMAL(38,2) * sign(a.sat) * sign(b.sat)
        * ((200 * abs(a.sat) + abs(b.sat)) // nullif(2 * abs(b.sat), 0))::BIGINT AS sat_ratio
FROM weeks a
JOIN weeks b ON b.d_week_seq = a.d_week_seq + 53
WHERE a.d_week_seq IN (SELECT d_week_seq FROM date_dim WHERE d_year = 2001)
    AND b.d_week_seq IN (SELECT d_week_seq FROM date_dim WHERE d_year = 2002)

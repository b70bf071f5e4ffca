SELECT
    count(*) FILTER (ws_sold_time_sk BETWEEN 21600 AND 28799) AS am_count,
    count(*) FILTER (ws_sold_time_sk BETWEEN 50400 AND 57599) AS pm_count,
    am_count / nullif(pm_count, 0) AS am_pm_ratio
FROM web_sales
JOIN small_dims household ON household.dim_sk = ws_ship_hdemo_sk
JOIN small_dims page ON page.dim_sk = ws_web_page_sk
WHERE household.hd_dep_count = 8 AND page.wp_char_count BETWEEN 5000 AND 5200

SELECT
    left(warehouse.w_warehouse_name, 20) AS warehouse_name,
    ship_mode.sm_type,
    outlet.web_name,
    count(*) FILTER (ws_ship_date_sk - ws_sold_date_sk <= 30) AS days_30,
    count(*) FILTER (ws_ship_date_sk - ws_sold_date_sk BETWEEN 31 AND 60) AS days_31_60,
    count(*) FILTER (ws_ship_date_sk - ws_sold_date_sk BETWEEN 61 AND 90) AS days_61_90,
    count(*) FILTER (ws_ship_date_sk - ws_sold_date_sk BETWEEN 91 AND 120) AS days_91_120,
    count(*) FILTER (ws_ship_date_sk - ws_sold_date_sk > 120) AS days_over_120
FROM web_sales
JOIN date_dim ON d_date_sk = ws_ship_date_sk
JOIN small_dims warehouse ON warehouse.dim_sk = ws_warehouse_sk
JOIN small_dims ship_mode ON ship_mode.dim_sk = ws_ship_mode_sk
JOIN small_dims outlet ON outlet.dim_sk = ws_web_site_sk
WHERE d_month_seq BETWEEN 1212 AND 1223
GROUP BY ALL

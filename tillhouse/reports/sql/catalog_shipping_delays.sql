SELECT
    left(warehouse.w_warehouse_name, 20) AS warehouse_name,
    ship_mode.sm_type,
    outlet.cc_name,
    count(*) FILTER (cs_ship_date_sk - cs_sold_date_sk <= 30) AS days_30,
    count(*) FILTER (cs_ship_date_sk - cs_sold_date_sk BETWEEN 31 AND 60) AS days_31_60,
    count(*) FILTER (cs_ship_date_sk - cs_sold_date_sk BETWEEN 61 AND 90) AS days_61_90,
    count(*) FILTER (cs_ship_date_sk - cs_sold_date_sk BETWEEN 91 AND 120) AS days_91_120,
    count(*) FILTER (cs_ship_date_sk - cs_sold_date_sk > 120) AS days_over_120
FROM catalog_sales
JOIN date_dim ON d_date_sk = cs_ship_date_sk
JOIN small_dims warehouse ON warehouse.dim_sk = cs_warehouse_sk
JOIN small_dims ship_mode ON ship_mode.dim_sk = cs_ship_mode_sk
JOIN small_dims outlet ON outlet.dim_sk = cs_call_center_sk
WHERE d_month_seq BETWEEN 1212 AND 1223
GROUP BY ALL

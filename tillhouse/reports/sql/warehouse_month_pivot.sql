WITH lines (d_date_sk, second_of_day, warehouse_sk, ship_mode_sk, sales, net) AS (
    SELECT
        ws_sold_date_sk, ws_sold_time_sk, ws_warehouse_sk, ws_ship_mode_sk,
        ws_sales_price * ws_quantity, ws_net_paid_inc_tax * ws_quantity
    FROM web_sales
    UNION ALL
    SELECT
        cs_sold_date_sk, cs_sold_time_sk, cs_warehouse_sk, cs_ship_mode_sk,
        cs_ext_sales_price * cs_quantity, cs_net_paid_inc_ship_tax * cs_quantity
    FROM catalog_sales
)
SELECT
    w_warehouse_name,
    w_warehouse_sq_ft,
    w_city,
    w_county,
    w_state,
    w_country,
    'DIAMOND,AIRBORNE' AS ship_carriers,
    d_year,
    coalesce(sum(sales) FILTER (d_moy = 1), 0) AS jan_sales,
    coalesce(sum(sales) FILTER (d_moy = 2), 0) AS feb_sales,
    coalesce(sum(sales) FILTER (d_moy = 3), 0) AS mar_sales,
    coalesce(sum(sales) FILTER (d_moy = 4), 0) AS apr_sales,
    coalesce(sum(sales) FILTER (d_moy = 5), 0) AS may_sales,
    coalesce(sum(sales) FILTER (d_moy = 6), 0) AS jun_sales,
    coalesce(sum(sales) FILTER (d_moy = 7), 0) AS jul_sales,
    coalesce(sum(sales) FILTER (d_moy = 8), 0) AS aug_sales,
    coalesce(sum(sales) FILTER (d_moy = 9), 0) AS sep_sales,
    coalesce(sum(sales) FILTER (d_moy = 10), 0) AS oct_sales,
    coalesce(sum(sales) FILTER (d_moy = 11), 0) AS nov_sales,
    coalesce(sum(sales) FILTER (d_moy = 12), 0) AS dec_sales,
    (100 * jan_sales)::DOUBLE / nullif(100.0 * w_warehouse_sq_ft, 0) AS jan_sales_per_sq_ft,
    (100 * feb_sales)::DOUBLE / nullif(100.0 * w_warehouse_sq_ft, 0) AS feb_sales_per_sq_ft,
    (100 * mar_sales)::DOUBLE / nullif(100.0 * w_warehouse_sq_ft, 0) AS mar_sales_per_sq_ft,
    (100 * apr_sales)::DOUBLE / nullif(100.0 * w_warehouse_sq_ft, 0) AS apr_sales_per_sq_ft,
    (100 * may_sales)::DOUBLE / nullif(100.0 * w_warehouse_sq_ft, 0) AS may_sales_per_sq_ft,
    (100 * jun_sales)::DOUBLE / nullif(100.0 * w_warehouse_sq_ft, 0) AS jun_sales_per_sq_ft,
    (100 * jul_sales)::DOUBLE / nullif(100.0 * w_warehouse_sq_ft, 0) AS jul_sales_per_sq_ft,
    (100 * aug_sales)::DOUBLE / nullif(100.0 * w_warehouse_sq_ft, 0) AS aug_sales_per_sq_ft,
    (100 * sep_sales)::DOUBLE / nullif(100.0 * w_warehouse_sq_ft, 0) AS sep_sales_per_sq_ft,
    (100 * oct_sales)::DOUBLE / nullif(100.0 * w_warehouse_sq_ft, 0) AS oct_sales_per_sq_ft,
    (100 * nov_sales)::DOUBLE / nullif(100.0 * w_warehouse_sq_ft, 0) AS nov_sales_per_sq_ft,
    (100 * dec_sales)::DOUBLE / nullif(100.0 * w_warehouse_sq_ft, 0) AS dec_sales_per_sq_ft,
    coalesce(sum(net) FILTER (d_moy = 1), 0) AS jan_net,
    coalesce(sum(net) FILTER (d_moy = 2), 0) AS feb_net,
    coalesce(sum(net) FILTER (d_moy = 3), 0) AS mar_net,
    coalesce(sum(net) FILTER (d_moy = 4), 0) AS apr_net,
    coalesce(sum(net) FILTER (d_moy = 5), 0) AS may_net,
    coalesce(sum(net) FILTER (d_moy = 6), 0) AS jun_net,
    coalesce(sum(net) FILTER (d_moy = 7), 0) AS jul_net,
    coalesce(sum(net) FILTER (d_moy = 8), 0) AS aug_net,
    coalesce(sum(net) FILTER (d_moy = 9), 0) AS sep_net,
    coalesce(sum(net) FILTER (d_moy = 10), 0) AS oct_net,
    coalesce(sum(net) FILTER (d_moy = 11), 0) AS nov_net,
    coalesce(sum(net) FILTER (d_moy = 12), 0) AS dec_net
FROM lines
JOIN date_dim USING (d_date_sk)
JOIN small_dims ON dim_sk = warehouse_sk
WHERE d_year = 2002 AND second_of_day BETWEEN 49530 AND 78330
    AND ship_mode_sk IN (SELECT dim_sk FROM small_dims WHERE sm_carrier IN ('DIAMOND', 'AIRBORNE'))
GROUP BY w_warehouse_name, w_warehouse_sq_ft, w_city, w_county, w_state, w_country, d_year

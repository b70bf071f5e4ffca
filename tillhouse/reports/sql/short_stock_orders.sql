SELECT
    i_item_desc,
    warehouse.w_warehouse_name,
    sold.d_week_seq,
    count(*) - count(promotion.dim_sk) AS no_promo,
    count(promotion.dim_sk) AS promo,
    count(*) AS total_count
FROM catalog_sales
JOIN date_dim sold ON sold.d_date_sk = cs_sold_date_sk
JOIN date_dim shipped ON shipped.d_date_sk = cs_ship_date_sk
JOIN item ON i_item_sk = cs_item_sk
JOIN customer_demographics ON cd_demo_sk = cs_bill_cdemo_sk
JOIN small_dims household ON household.dim_sk = cs_bill_hdemo_sk
JOIN (SELECT * FROM inventory JOIN date_dim ON d_date_sk = inv_date_sk) stock
    ON inv_item_sk = cs_item_sk AND stock.d_week_seq = sold.d_week_seq
JOIN small_dims warehouse ON warehouse.dim_sk = inv_warehouse_sk
LEFT JOIN small_dims promotion ON promotion.dim_sk = cs_promo_sk
WHERE sold.d_year = 2001 AND shipped.d_date - sold.d_date > 5
    AND cd_marital_status = 'M' AND household.hd_buy_potential = '1001-5000'
    AND inv_quantity_on_hand < cs_quantity
GROUP BY ALL
ORDER BY
    total_count DESC NULLS LAST,
    i_item_desc NULLS FIRST,
    warehouse.w_warehouse_name NULLS FIRST,
    sold.d_week_seq NULLS FIRST
LIMIT 100

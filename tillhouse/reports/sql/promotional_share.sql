WITH advertised AS (
    SELECT dim_sk FROM small_dims WHERE 'Y' IN (p_channel_dmail, p_channel_email, p_channel_tv)
)
SELECT
    sum(ss_ext_sales_price) FILTER (advertised.dim_sk IS NOT NULL) AS promotional,
    sum(ss_ext_sales_price) AS total,
    (10000 * promotional)::DOUBLE / nullif(100 * total, 0) AS promotional_pct
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN item ON i_item_sk = ss_item_sk
JOIN small_dims store ON store.dim_sk = ss_store_sk
JOIN customer_dim ON c_customer_sk = ss_customer_sk
JOIN customer_address ON ca_address_sk = c_current_addr_sk
LEFT JOIN advertised ON advertised.dim_sk = ss_promo_sk
WHERE d_year = 1999 AND d_moy = 11 AND i_category = 'Books'
    AND s_gmt_offset = -7 AND ca_gmt_offset = -7

SELECT i_brand_id, i_brand, sum(ss_ext_sales_price) AS revenue
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN item ON i_item_sk = ss_item_sk
WHERE d_year = 2001 AND d_moy = 12 AND i_manager_id = 36
GROUP BY ALL
ORDER BY
    revenue DESC NULLS LAST,
    i_brand_id NULLS FIRST,
    i_brand NULLS FIRST
LIMIT 100

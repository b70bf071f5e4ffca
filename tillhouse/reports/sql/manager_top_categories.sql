SELECT i_category_id, i_category, d_year, sum(ss_ext_sales_price) AS revenue
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN item ON i_item_sk = ss_item_sk
WHERE d_year = 1998 AND d_moy = 12 AND i_manager_id = 1
GROUP BY ALL
ORDER BY
    revenue DESC NULLS LAST,
    i_category_id NULLS FIRST,
    i_category NULLS FIRST
LIMIT 100

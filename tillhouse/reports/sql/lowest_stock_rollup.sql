SELECT
    bit_count(grouping(i_product_name, i_brand, i_class, i_category))::INT AS level,
    i_product_name,
    i_brand,
    i_class,
    i_category,
    sum(inv_quantity_on_hand)::DOUBLE / count(inv_quantity_on_hand) AS avg_on_hand
FROM inventory
JOIN date_dim ON d_date_sk = inv_date_sk
JOIN item ON i_item_sk = inv_item_sk
WHERE d_month_seq BETWEEN 1212 AND 1223
GROUP BY ROLLUP (i_product_name, i_brand, i_class, i_category)
HAVING count(*) > 0
ORDER BY
    avg_on_hand NULLS FIRST,
    i_product_name NULLS FIRST,
    i_brand NULLS FIRST,
    i_class NULLS FIRST,
    i_category NULLS FIRST,
    level NULLS FIRST
LIMIT 100

SELECT DISTINCT i_item_id, i_item_desc, i_current_price
FROM inventory
JOIN date_dim ON d_date_sk = inv_date_sk
JOIN item ON i_item_sk = inv_item_sk
SEMI JOIN store_sales ON ss_item_sk = i_item_sk
WHERE i_current_price BETWEEN 30 AND 60 AND i_manufact_id IN (437, 129, 727, 663)
    AND inv_quantity_on_hand BETWEEN 100 AND 500
    AND d_date BETWEEN DATE '2002-05-30' AND DATE '2002-07-29'

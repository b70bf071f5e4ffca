SELECT DISTINCT i_item_id, i_item_desc, i_current_price
FROM inventory
JOIN date_dim ON d_date_sk = inv_date_sk
JOIN item ON i_item_sk = inv_item_sk
SEMI JOIN catalog_sales ON cs_item_sk = i_item_sk
WHERE i_current_price BETWEEN 22 AND 52 AND i_manufact_id IN (678, 964, 918, 849)
    AND inv_quantity_on_hand BETWEEN 100 AND 500
    AND d_date BETWEEN DATE '2001-06-02' AND DATE '2001-08-01'

WITH lines (d_date_sk, i_item_sk, ca_address_sk, amount) AS (
    SELECT ss_sold_date_sk, ss_item_sk, ss_addr_sk, ss_ext_sales_price FROM store_sales
    UNION ALL
    SELECT cs_sold_date_sk, cs_item_sk, cs_bill_addr_sk, cs_ext_sales_price FROM catalog_sales
    UNION ALL
    SELECT ws_sold_date_sk, ws_item_sk, ws_bill_addr_sk, ws_ext_sales_price FROM web_sales
)
SELECT i_item_id, sum(amount) AS total_sales
FROM lines
JOIN date_dim USING (d_date_sk)
JOIN item USING (i_item_sk)
JOIN customer_address USING (ca_address_sk)
WHERE d_year = 1999 AND d_moy = 9 AND ca_gmt_offset = -6
    AND i_item_id IN (SELECT i_item_id FROM item WHERE i_category = 'Children')
GROUP BY ALL

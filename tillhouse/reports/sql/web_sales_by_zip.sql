SELECT ca_zip, ca_county, sum(ws_sales_price) AS sales
FROM web_sales
JOIN date_dim ON d_date_sk = ws_sold_date_sk
JOIN item ON i_item_sk = ws_item_sk
JOIN customer_dim ON c_customer_sk = ws_bill_customer_sk
JOIN customer_address ON ca_address_sk = c_current_addr_sk
WHERE d_year = 2000 AND d_qoy = 2
    AND (
        left(ca_zip, 5) IN (
            '85669', '86197', '88274', '83405', '86475', '85392', '85460', '80348', '81792'
        )
        OR EXISTS (
            SELECT 1
            FROM item listed
            WHERE listed.i_item_id = item.i_item_id
                AND listed.i_item_sk IN (2, 3, 5, 7, 11, 13, 17, 19, 23, 29)
        )
    )
GROUP BY ALL

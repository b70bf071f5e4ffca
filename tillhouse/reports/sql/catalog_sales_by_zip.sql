SELECT ca_zip, sum(cs_sales_price) AS sales
FROM catalog_sales
JOIN date_dim ON d_date_sk = cs_sold_date_sk
JOIN customer_dim ON c_customer_sk = cs_bill_customer_sk
JOIN customer_address ON ca_address_sk = c_current_addr_sk
WHERE d_year = 2000 AND d_qoy = 2
    AND (
        left(ca_zip, 5) IN (
            '85669', '86197', '88274', '83405', '86475', '85392', '85460', '80348', '81792'
        )
        OR ca_state IN ('CA', 'WA', 'GA')
        OR cs_sales_price > 500
    )
GROUP BY ALL

WITH orders (d_date_sk, i_item_sk, c_customer_sk) AS (
    SELECT cs_sold_date_sk, cs_item_sk, cs_bill_customer_sk FROM catalog_sales
    UNION ALL
    SELECT ws_sold_date_sk, ws_item_sk, ws_bill_customer_sk FROM web_sales
), buyers AS (
    SELECT c_customer_sk
    FROM orders
    JOIN date_dim USING (d_date_sk)
    JOIN item USING (i_item_sk)
    WHERE d_year = 1999 AND d_moy = 3 AND i_category = 'Jewelry' AND i_class = 'consignment'
), customers AS (
    SELECT c_customer_sk, trunc(sum(ss_ext_sales_price) * 0.02)::BIGINT AS segment
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    JOIN customer_dim ON c_customer_sk = ss_customer_sk
    JOIN customer_address ON ca_address_sk = c_current_addr_sk
    JOIN small_dims ON s_county = ca_county AND s_state = ca_state
    SEMI JOIN buyers USING (c_customer_sk)
    WHERE d_year = 1999 AND d_moy BETWEEN 4 AND 6
    GROUP BY ALL
)
SELECT segment, count(*) AS customer_count, 50 * segment AS segment_base
FROM customers
GROUP BY segment

WITH premium AS (
    SELECT i_item_sk
    FROM item
    WHERE i_category IS NOT NULL
    WINDOW category AS (PARTITION BY i_category)
    QUALIFY 10 * i_current_price * count(i_current_price) OVER category
        > 12 * sum(i_current_price) OVER category
)
SELECT ca_state, count(*) AS line_count
FROM store_sales
JOIN date_dim ON d_date_sk = ss_sold_date_sk
JOIN premium ON i_item_sk = ss_item_sk
JOIN customer_dim ON c_customer_sk = ss_customer_sk
JOIN customer_address ON ca_address_sk = c_current_addr_sk
WHERE d_year = 2000 AND d_moy = 2
GROUP BY ALL
HAVING line_count >= 10

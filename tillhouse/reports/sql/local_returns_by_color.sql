WITH cells AS (
    SELECT i_color, c_last_name, c_first_name, s_store_name, sum(ss_sales_price) AS cell
    FROM store_sales
    JOIN channel_returns
        ON rt_channel = 'store' AND rt_item_sk = ss_item_sk AND rt_order_number = ss_ticket_number
    JOIN item ON i_item_sk = ss_item_sk
    JOIN small_dims ON dim_sk = ss_store_sk
    JOIN customer_dim ON c_customer_sk = ss_customer_sk
    JOIN customer_address ON ca_address_sk = c_current_addr_sk
    WHERE s_market_id = 7 AND s_zip = ca_zip AND c_birth_country <> upper(ca_country)
    GROUP BY 1, 2, 3, 4, ca_state, s_state, i_current_price, i_manager_id, i_units, i_size
)
SELECT i_color, c_last_name, c_first_name, s_store_name, sum(cell) AS paid
FROM cells
WHERE i_color IN ('orchid', 'chiffon')
GROUP BY ALL
HAVING 20 * paid * (SELECT count(cell) FROM cells) > (SELECT sum(cell) FROM cells)

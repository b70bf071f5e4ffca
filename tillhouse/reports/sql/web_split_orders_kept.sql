SELECT
    count(DISTINCT line.ws_order_number) AS order_count,
    sum(line.ws_ext_ship_cost) AS ship_cost,
    sum(line.ws_net_profit) AS net_profit
FROM web_sales line
JOIN date_dim ON d_date_sk = ws_ship_date_sk
JOIN customer_address ON ca_address_sk = ws_ship_addr_sk
JOIN small_dims ON dim_sk = ws_web_site_sk
SEMI JOIN web_sales other
    ON other.ws_order_number = line.ws_order_number
    AND other.ws_warehouse_sk <> line.ws_warehouse_sk
ANTI JOIN channel_returns ON rt_channel = 'web' AND rt_order_number = line.ws_order_number
WHERE d_date BETWEEN DATE '1999-05-01' AND DATE '1999-06-30'
    AND ca_state = 'TX' AND web_company_name = 'pri'

SELECT
    count(DISTINCT line.cs_order_number) AS order_count,
    sum(line.cs_ext_ship_cost) AS ship_cost,
    sum(line.cs_net_profit) AS net_profit
FROM catalog_sales line
JOIN date_dim ON d_date_sk = cs_ship_date_sk
JOIN customer_address ON ca_address_sk = cs_ship_addr_sk
JOIN small_dims ON dim_sk = cs_call_center_sk
SEMI JOIN catalog_sales other
    ON other.cs_order_number = line.cs_order_number
    AND other.cs_warehouse_sk <> line.cs_warehouse_sk
ANTI JOIN channel_returns ON rt_channel = 'catalog' AND rt_order_number = line.cs_order_number
WHERE d_date BETWEEN DATE '1999-02-01' AND DATE '1999-04-02'
    AND ca_state = 'IL' AND cc_county = 'Williamson County'

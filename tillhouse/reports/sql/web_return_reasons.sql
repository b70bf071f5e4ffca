WITH buyer_bands (marital_status, education, min_price, max_price) AS (
    VALUES
        ('M', '4 yr Degree', 100, 150),
        ('D', 'Primary', 50, 100),
        ('U', 'Advanced Degree', 150, 200)
), region_bands (states, min_profit, max_profit) AS (
    VALUES
        (['KY', 'GA', 'NM'], 100, 200),
        (['MT', 'OR', 'IN'], 150, 300),
        (['WI', 'MO', 'WV'], 50, 250)
)
SELECT
    reason.r_reason_desc,
    left(reason.r_reason_desc, 20) AS reason_prefix,
    avg(ws_quantity) AS avg_quantity,
    avg(rt_refunded_cash) AS avg_refunded_cash,
    avg(rt_fee) AS avg_fee
FROM web_sales
JOIN date_dim ON d_date_sk = ws_sold_date_sk
JOIN channel_returns
    ON rt_channel = 'web' AND rt_item_sk = ws_item_sk AND rt_order_number = ws_order_number
JOIN small_dims page ON page.dim_sk = ws_web_page_sk
JOIN small_dims reason ON reason.dim_sk = rt_reason_sk
JOIN customer_demographics refunded ON refunded.cd_demo_sk = rt_refunded_cdemo_sk
JOIN customer_demographics returner ON returner.cd_demo_sk = rt_returning_cdemo_sk
JOIN customer_address ON ca_address_sk = rt_refunded_addr_sk
SEMI JOIN buyer_bands
    ON marital_status = refunded.cd_marital_status AND education = refunded.cd_education_status
    AND ws_sales_price BETWEEN min_price AND max_price
SEMI JOIN region_bands
    ON list_contains(states, ca_state) AND ws_net_profit BETWEEN min_profit AND max_profit
WHERE d_year = 1998 AND ca_country = 'United States'
    AND returner.cd_marital_status = refunded.cd_marital_status
    AND returner.cd_education_status = refunded.cd_education_status
GROUP BY ALL

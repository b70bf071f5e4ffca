WITH bookings (kind, outlet_sk, day_sk, sold, gain, taken_back, loss) AS (
    SELECT 'store', ss_store_sk, ss_sold_date_sk, ss_ext_sales_price, ss_net_profit, 0, 0
    FROM store_sales
    UNION ALL
    SELECT 'catalog', cs_catalog_page_sk, cs_sold_date_sk, cs_ext_sales_price, cs_net_profit, 0, 0
    FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_web_site_sk, ws_sold_date_sk, ws_ext_sales_price, ws_net_profit, 0, 0
    FROM web_sales
    UNION ALL
    SELECT rt_channel, rt_store_sk, rt_returned_date_sk, 0, 0, rt_return_amt, rt_net_loss
    FROM channel_returns
    WHERE rt_channel = 'store'
    UNION ALL
    SELECT rt_channel, rt_catalog_page_sk, rt_returned_date_sk, 0, 0, rt_return_amt, rt_net_loss
    FROM channel_returns
    WHERE rt_channel = 'catalog'
    UNION ALL
    SELECT rt_channel, ws_web_site_sk, rt_returned_date_sk, 0, 0, rt_return_amt, rt_net_loss
    FROM web_sales
    JOIN channel_returns
        ON rt_channel = 'web' AND rt_item_sk = ws_item_sk AND rt_order_number = ws_order_number
), labelled AS (
    SELECT
        kind || ' channel' AS channel,
        CASE kind
            WHEN 'store' THEN 'store' || s_store_id
            WHEN 'catalog' THEN 'catalog_page' || cp_catalog_page_id
            WHEN 'web' THEN 'web_site' || web_site_id
        END AS id,
        bookings.*
    FROM bookings
    JOIN small_dims ON dim_sk = outlet_sk
    JOIN date_dim ON d_date_sk = day_sk
    WHERE d_date BETWEEN DATE '1998-08-04' AND DATE '1998-08-18'
)
SELECT
    bit_count(grouping(channel, id))::INT AS level,
    channel,
    id,
    coalesce(sum(sold), 0) AS sales,
    coalesce(sum(taken_back), 0) AS returned,
    coalesce(sum(gain), 0) - coalesce(sum(loss), 0) AS profit
FROM labelled
GROUP BY ROLLUP (channel, id)
HAVING count(*) > 0

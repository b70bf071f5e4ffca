WITH lines (kind, outlet_sk, i_item_sk, order_number, d_date_sk, promo_sk, amount, gain) AS (
    SELECT
        'store', ss_store_sk, ss_item_sk, ss_ticket_number,
        ss_sold_date_sk, ss_promo_sk, ss_ext_sales_price, ss_net_profit
    FROM store_sales
    UNION ALL
    SELECT
        'catalog', cs_catalog_page_sk, cs_item_sk, cs_order_number,
        cs_sold_date_sk, cs_promo_sk, cs_ext_sales_price, cs_net_profit
    FROM catalog_sales
    UNION ALL
    SELECT
        'web', ws_web_site_sk, ws_item_sk, ws_order_number,
        ws_sold_date_sk, ws_promo_sk, ws_ext_sales_price, ws_net_profit
    FROM web_sales
), labelled AS (
    SELECT
        kind || ' channel' AS channel,
        CASE kind
            WHEN 'store' THEN 'store' || s_store_id
            WHEN 'catalog' THEN 'catalog_page' || cp_catalog_page_id
            WHEN 'web' THEN 'web_site' || web_site_id
        END AS id,
        amount,
        coalesce(rt_return_amt, 0) AS taken_back,
        gain - coalesce(rt_net_loss, 0) AS net_gain
    FROM lines
    JOIN date_dim USING (d_date_sk)
    JOIN item USING (i_item_sk)
    JOIN small_dims ON dim_sk = outlet_sk
    LEFT JOIN channel_returns
        ON rt_channel = kind AND rt_item_sk = i_item_sk AND rt_order_number = order_number
    WHERE d_date BETWEEN DATE '1998-08-04' AND DATE '1998-09-03' AND i_current_price > 50
        AND promo_sk IN (SELECT dim_sk FROM small_dims WHERE p_channel_tv = 'N')
)
SELECT
    bit_count(grouping(channel, id))::INT AS level,
    channel,
    id,
    sum(amount) AS sales,
    sum(taken_back) AS returned,
    sum(net_gain) AS profit
FROM labelled
GROUP BY ROLLUP (channel, id)
HAVING count(*) > 0

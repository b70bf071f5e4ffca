WITH period AS (
    SELECT d_date_sk FROM date_dim WHERE d_date BETWEEN DATE '1998-08-04' AND DATE '1998-09-03'
), lines (kind, id, d_date_sk, amount, gain) AS (
    SELECT 'store', ss_store_sk, ss_sold_date_sk, ss_ext_sales_price, ss_net_profit
    FROM store_sales
    UNION ALL
    SELECT 'catalog', cs_call_center_sk, cs_sold_date_sk, cs_ext_sales_price, cs_net_profit
    FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_web_page_sk, ws_sold_date_sk, ws_ext_sales_price, ws_net_profit
    FROM web_sales
), sold AS (
    SELECT kind, id, sum(amount) AS sales, sum(gain) AS gain
    FROM lines
    JOIN period USING (d_date_sk)
    WHERE kind = 'catalog' OR id IN (SELECT dim_sk FROM small_dims)
    GROUP BY ALL
), taken_back AS (
    SELECT
        rt_channel AS kind,
        CASE rt_channel
            WHEN 'store' THEN rt_store_sk
            WHEN 'catalog' THEN rt_call_center_sk
            WHEN 'web' THEN rt_web_page_sk
        END AS id,
        sum(rt_return_amt) AS returned,
        sum(rt_net_loss) AS loss
    FROM channel_returns
    JOIN period ON d_date_sk = rt_returned_date_sk
    GROUP BY ALL
), pairs (channel, id, sales, returned, profit) AS (
    SELECT kind || ' channel', id, sales, coalesce(returned, 0), gain - coalesce(loss, 0)
    FROM sold
    LEFT JOIN taken_back USING (kind, id)
    WHERE kind <> 'catalog'
    UNION ALL
    SELECT kind || ' channel', sold.id, sales, returned, gain - loss
    FROM sold
    JOIN taken_back USING (kind)
    WHERE kind = 'catalog'
)
SELECT
    bit_count(grouping(channel, id))::INT AS level,
    channel,
    id,
    sum(sales) AS sales,
    sum(returned) AS returned,
    sum(profit) AS profit
FROM pairs
GROUP BY ROLLUP (channel, id)
HAVING count(*) > 0

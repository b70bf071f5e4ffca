SELECT
    i_item_id,
    i_item_desc,
    s_store_id,
    s_store_name,
    sum(ss_quantity)::BIGINT AS sold_quantity,
    sum(rt_return_quantity)::BIGINT AS returned_quantity,
    sum(cs_quantity)::BIGINT AS rebought_quantity
FROM store_sales
JOIN channel_returns
    ON rt_channel = 'store' AND rt_item_sk = ss_item_sk AND rt_order_number = ss_ticket_number
    AND rt_returning_customer_sk = ss_customer_sk
JOIN catalog_sales ON cs_item_sk = ss_item_sk AND cs_bill_customer_sk = ss_customer_sk
JOIN date_dim sold ON sold.d_date_sk = ss_sold_date_sk
JOIN date_dim returned ON returned.d_date_sk = rt_returned_date_sk
JOIN date_dim rebought ON rebought.d_date_sk = cs_sold_date_sk
JOIN item ON i_item_sk = ss_item_sk
JOIN small_dims ON dim_sk = ss_store_sk
WHERE sold.d_year = 1999 AND sold.d_moy = 4
    AND returned.d_year = 1999 AND returned.d_moy BETWEEN 4 AND 7
    AND rebought.d_year BETWEEN 1999 AND 2001
GROUP BY ALL

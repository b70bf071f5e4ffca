SELECT
    i_item_id,
    i_item_desc,
    s_state,
    count(ss_quantity) AS sold_count,
    avg(ss_quantity) AS sold_avg,
    stddev_samp(ss_quantity) AS sold_stddev,
    stddev_samp(ss_quantity) / nullif(avg(ss_quantity), 0) AS sold_cov,
    count(rt_return_quantity) AS returned_count,
    avg(rt_return_quantity) AS returned_avg,
    stddev_samp(rt_return_quantity) AS returned_stddev,
    stddev_samp(rt_return_quantity) / nullif(avg(rt_return_quantity), 0) AS returned_cov,
    count(cs_quantity) AS rebought_count,
    avg(cs_quantity) AS rebought_avg,
    stddev_samp(cs_quantity) AS rebought_stddev,
    stddev_samp(cs_quantity) / nullif(avg(cs_quantity), 0) AS rebought_cov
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
WHERE sold.d_quarter_name = '1998Q1'
    AND returned.d_quarter_name IN ('1998Q1', '1998Q2', '1998Q3')
    AND rebought.d_quarter_name IN ('1998Q1', '1998Q2', '1998Q3')
GROUP BY ALL

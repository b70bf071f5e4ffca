WITH fees AS (
    SELECT rt_returning_customer_sk AS c_customer_sk, rt_store_sk, sum(rt_fee) AS total_fee
    FROM channel_returns
    JOIN date_dim ON d_date_sk = rt_returned_date_sk
    WHERE rt_channel = 'store' AND d_year = 2000
    GROUP BY ALL
), outliers AS (
    SELECT *
    FROM fees
    WINDOW store AS (PARTITION BY rt_store_sk)
    QUALIFY 10 * total_fee * count(total_fee) OVER store > 12 * sum(total_fee) OVER store
)
SELECT c_customer_sk, rt_store_sk, c_customer_id, total_fee
FROM outliers
JOIN customer_dim USING (c_customer_sk)
JOIN small_dims ON dim_sk = rt_store_sk
WHERE s_state = 'TN'

WITH levels AS (
    SELECT
        bit_count(grouping(s_state, s_county))::INT AS level,
        s_state,
        s_county,
        sum(ss_net_profit) AS net_profit
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    JOIN small_dims ON dim_sk = ss_store_sk
    WHERE d_month_seq BETWEEN 1212 AND 1223 AND s_state IS NOT NULL
    GROUP BY ROLLUP (s_state, s_county)
    HAVING count(*) > 0
)
SELECT *, rank() OVER siblings::INT AS rank_within_parent
FROM levels
WINDOW siblings AS (
    PARTITION BY level, if(level = 0, s_state, NULL) ORDER BY net_profit DESC NULLS LAST
)

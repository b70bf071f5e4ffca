WITH levels AS (
    SELECT
        bit_count(grouping(i_category, i_class))::INT AS level,
        i_category,
        i_class,
        sum(ws_net_paid) AS net_paid
    FROM web_sales
    JOIN date_dim ON d_date_sk = ws_sold_date_sk
    JOIN item ON i_item_sk = ws_item_sk
    WHERE d_month_seq BETWEEN 1212 AND 1223
    GROUP BY ROLLUP (i_category, i_class)
    HAVING count(*) > 0
)
SELECT *, rank() OVER siblings::INT AS rank_within_parent
FROM levels
WINDOW siblings AS (
    PARTITION BY level, if(level = 0, i_category, NULL) ORDER BY net_paid DESC NULLS LAST
)

WITH buckets (bucket, quantity, price, coupon, cost) AS (
    VALUES
        (1, [0, 5], [11, 21], [460, 1460], [14, 34]),
        (2, [6, 10], [91, 101], [1430, 2430], [32, 52]),
        (3, [11, 15], [66, 76], [920, 1920], [4, 24]),
        (4, [16, 20], [142, 152], [3054, 4054], [80, 100]),
        (5, [21, 25], [135, 145], [14180, 15180], [38, 58]),
        (6, [26, 30], [28, 38], [2513, 3513], [42, 62])
)
SELECT
    avg(ss_list_price) FILTER (bucket = 1) AS b1_avg,
    count(ss_list_price) FILTER (bucket = 1) AS b1_count,
    count(DISTINCT ss_list_price) FILTER (bucket = 1) AS b1_distinct,
    avg(ss_list_price) FILTER (bucket = 2) AS b2_avg,
    count(ss_list_price) FILTER (bucket = 2) AS b2_count,
    count(DISTINCT ss_list_price) FILTER (bucket = 2) AS b2_distinct,
    avg(ss_list_price) FILTER (bucket = 3) AS b3_avg,
    count(ss_list_price) FILTER (bucket = 3) AS b3_count,
    count(DISTINCT ss_list_price) FILTER (bucket = 3) AS b3_distinct,
    avg(ss_list_price) FILTER (bucket = 4) AS b4_avg,
    count(ss_list_price) FILTER (bucket = 4) AS b4_count,
    count(DISTINCT ss_list_price) FILTER (bucket = 4) AS b4_distinct,
    avg(ss_list_price) FILTER (bucket = 5) AS b5_avg,
    count(ss_list_price) FILTER (bucket = 5) AS b5_count,
    count(DISTINCT ss_list_price) FILTER (bucket = 5) AS b5_distinct,
    avg(ss_list_price) FILTER (bucket = 6) AS b6_avg,
    count(ss_list_price) FILTER (bucket = 6) AS b6_count,
    count(DISTINCT ss_list_price) FILTER (bucket = 6) AS b6_distinct
FROM store_sales
JOIN buckets ON ss_quantity BETWEEN quantity[1] AND quantity[2]
WHERE ss_list_price BETWEEN price[1] AND price[2]
    OR ss_coupon_amt BETWEEN coupon[1] AND coupon[2]
    OR ss_wholesale_cost BETWEEN cost[1] AND cost[2]

SELECT
    count(*) FILTER (ss_sold_time_sk BETWEEN 30600 AND 32399) AS h8_30_to_9,
    count(*) FILTER (ss_sold_time_sk BETWEEN 32400 AND 34199) AS h9_to_9_30,
    count(*) FILTER (ss_sold_time_sk BETWEEN 34200 AND 35999) AS h9_30_to_10,
    count(*) FILTER (ss_sold_time_sk BETWEEN 36000 AND 37799) AS h10_to_10_30,
    count(*) FILTER (ss_sold_time_sk BETWEEN 37800 AND 39599) AS h10_30_to_11,
    count(*) FILTER (ss_sold_time_sk BETWEEN 39600 AND 41399) AS h11_to_11_30,
    count(*) FILTER (ss_sold_time_sk BETWEEN 41400 AND 43199) AS h11_30_to_12,
    count(*) FILTER (ss_sold_time_sk BETWEEN 43200 AND 44999) AS h12_to_12_30
FROM store_sales
JOIN small_dims store ON store.dim_sk = ss_store_sk
JOIN small_dims household ON household.dim_sk = ss_hdemo_sk
WHERE store.s_store_name = 'ese'
    AND household.hd_dep_count IN (0, 1, 3)
    AND household.hd_vehicle_count <= household.hd_dep_count + 2

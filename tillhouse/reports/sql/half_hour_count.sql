SELECT count(*) AS line_count
FROM store_sales
JOIN small_dims store ON store.dim_sk = ss_store_sk
JOIN small_dims household ON household.dim_sk = ss_hdemo_sk
WHERE store.s_store_name = 'ese' AND household.hd_dep_count = 5
    AND ss_sold_time_sk BETWEEN 30600 AND 32399

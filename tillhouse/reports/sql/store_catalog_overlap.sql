WITH store_pairs AS (
    SELECT ss_customer_sk, ss_item_sk
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    WHERE d_month_seq BETWEEN 1212 AND 1223 AND ss_customer_sk IS NOT NULL
), catalog_pairs AS (
    SELECT cs_bill_customer_sk, cs_item_sk
    FROM catalog_sales
    JOIN date_dim ON d_date_sk = cs_sold_date_sk
    WHERE d_month_seq BETWEEN 1212 AND 1223 AND cs_bill_customer_sk IS NOT NULL
)
SELECT
    (SELECT count(*) FROM (FROM store_pairs EXCEPT FROM catalog_pairs)) AS store_only,
    (SELECT count(*) FROM (FROM catalog_pairs EXCEPT FROM store_pairs)) AS catalog_only,
    (SELECT count(*) FROM (FROM store_pairs INTERSECT FROM catalog_pairs)) AS store_and_catalog

WITH catalog_years AS (
    SELECT
        cs_bill_customer_sk AS c_customer_sk,
        sum(
            0.5 * (cs_ext_list_price - cs_ext_wholesale_cost - cs_ext_discount_amt)
            + 0.5 * cs_ext_sales_price
        ) FILTER (d_year = 2001) AS catalog_2001,
        sum(
            0.5 * (cs_ext_list_price - cs_ext_wholesale_cost - cs_ext_discount_amt)
            + 0.5 * cs_ext_sales_price
        ) FILTER (d_year = 2002) AS catalog_2002
    FROM catalog_sales
    JOIN date_dim ON d_date_sk = cs_sold_date_sk
    GROUP BY ALL
), store_years AS (
    SELECT
        ss_customer_sk AS c_customer_sk,
        sum(
            0.5 * (ss_ext_list_price - ss_ext_wholesale_cost - ss_ext_discount_amt)
            + 0.5 * ss_ext_sales_price
        ) FILTER (d_year = 2001) AS store_2001,
        sum(
            0.5 * (ss_ext_list_price - ss_ext_wholesale_cost - ss_ext_discount_amt)
            + 0.5 * ss_ext_sales_price
        ) FILTER (d_year = 2002) AS store_2002
    FROM store_sales
    JOIN date_dim ON d_date_sk = ss_sold_date_sk
    GROUP BY ALL
), web_years AS (
    SELECT
        ws_bill_customer_sk AS c_customer_sk,
        sum(
            0.5 * (ws_ext_list_price - ws_ext_wholesale_cost - ws_ext_discount_amt)
            + 0.5 * ws_ext_sales_price
        ) FILTER (d_year = 2001) AS web_2001,
        sum(
            0.5 * (ws_ext_list_price - ws_ext_wholesale_cost - ws_ext_discount_amt)
            + 0.5 * ws_ext_sales_price
        ) FILTER (d_year = 2002) AS web_2002
    FROM web_sales
    JOIN date_dim ON d_date_sk = ws_sold_date_sk
    GROUP BY ALL
)
SELECT c_customer_sk, c_customer_id, c_first_name, c_last_name, c_email_address
FROM customer_dim
JOIN catalog_years USING (c_customer_sk)
JOIN store_years USING (c_customer_sk)
JOIN web_years USING (c_customer_sk)
WHERE catalog_2001 > 0 AND store_2001 > 0 AND web_2001 > 0
    AND catalog_2002 * store_2001 > store_2002 * catalog_2001
    AND catalog_2002 * web_2001 > web_2002 * catalog_2001

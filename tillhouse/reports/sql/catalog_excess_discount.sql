WITH excessive AS (
    SELECT cs_ext_discount_amt AS discount
    FROM catalog_sales
    JOIN date_dim ON d_date_sk = cs_sold_date_sk
    JOIN item ON i_item_sk = cs_item_sk
    WHERE d_date BETWEEN DATE '1998-03-18' AND DATE '1998-06-16' AND i_manufact_id = 269
    WINDOW same_item AS (PARTITION BY i_item_sk)
    QUALIFY 10 * discount * count(discount) OVER same_item > 13 * sum(discount) OVER same_item
)
SELECT sum(discount) AS excess_discount FROM excessive

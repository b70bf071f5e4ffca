WITH catalog_successes AS (
    SELECT cs_item_sk AS i_item_sk
    FROM catalog_sales
    JOIN channel_returns
        ON rt_channel = 'catalog' AND rt_item_sk = cs_item_sk AND rt_order_number = cs_order_number
    GROUP BY ALL
    HAVING sum(cs_ext_list_price) > 2 * sum(rt_refunded_cash + rt_reversed_charge + rt_store_credit)
), sale_groups AS (
    SELECT
        i_item_sk,
        i_product_name,
        s_store_name,
        s_zip,
        bought.ca_street_number AS b_street_number,
        bought.ca_street_name AS b_street_name,
        bought.ca_city AS b_city,
        bought.ca_zip AS b_zip,
        home.ca_street_number AS c_street_number,
        home.ca_street_name AS c_street_name,
        home.ca_city AS c_city,
        home.ca_zip AS c_zip,
        sold.d_year AS sold_year,
        first_sale.d_year AS first_sale_year,
        first_shipment.d_year AS first_shipment_year,
        count(*) AS cnt,
        sum(ss_wholesale_cost) AS wholesale,
        sum(ss_list_price) AS list,
        sum(ss_coupon_amt) AS coupon
    FROM store_sales
    JOIN channel_returns
        ON rt_channel = 'store' AND rt_item_sk = ss_item_sk AND rt_order_number = ss_ticket_number
    JOIN item ON i_item_sk = ss_item_sk
    SEMI JOIN catalog_successes USING (i_item_sk)
    JOIN small_dims ON dim_sk = ss_store_sk
    JOIN customer_dim ON c_customer_sk = ss_customer_sk
    JOIN date_dim sold ON sold.d_date_sk = ss_sold_date_sk
    JOIN date_dim first_sale ON first_sale.d_date_sk = c_first_sales_date_sk
    JOIN date_dim first_shipment ON first_shipment.d_date_sk = c_first_shipto_date_sk
    JOIN customer_address bought ON bought.ca_address_sk = ss_addr_sk
    JOIN customer_address home ON home.ca_address_sk = c_current_addr_sk
    JOIN customer_demographics at_sale ON at_sale.cd_demo_sk = ss_cdemo_sk
    JOIN customer_demographics today ON today.cd_demo_sk = c_current_cdemo_sk
    WHERE i_color IN ('maroon', 'burnished', 'dim', 'steel', 'navajo', 'chocolate')
        AND i_current_price BETWEEN 36 AND 45
        AND at_sale.cd_marital_status <> today.cd_marital_status
        AND ss_promo_sk IN (SELECT dim_sk FROM small_dims)
        AND ss_hdemo_sk IN (SELECT dim_sk FROM small_dims)
        AND c_current_hdemo_sk IN (SELECT dim_sk FROM small_dims)
    GROUP BY ALL
)
SELECT
    a.* EXCLUDE (sold_year, first_sale_year, first_shipment_year, cnt, wholesale, list, coupon),
    a.cnt AS cnt_2000,
    a.wholesale AS wholesale_2000,
    a.list AS list_2000,
    a.coupon AS coupon_2000,
    b.cnt AS cnt_2001,
    b.wholesale AS wholesale_2001,
    b.list AS list_2001,
    b.coupon AS coupon_2001
FROM sale_groups a
JOIN sale_groups b USING (i_item_sk, s_store_name, s_zip)
WHERE a.sold_year = 2000 AND b.sold_year = 2001 AND b.cnt <= a.cnt

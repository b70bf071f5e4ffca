SELECT
    (
        SELECT if(
            count(*) > 25437,
            sum(100 * ss_ext_discount_amt)::DOUBLE / (100 * count(ss_ext_discount_amt)),
            sum(100 * ss_net_profit)::DOUBLE / (100 * count(ss_net_profit))
        )
        FROM store_sales
        WHERE ss_quantity BETWEEN 1 AND 20
    ) AS bucket1,
    (
        SELECT if(
            count(*) > 22746,
            sum(100 * ss_ext_discount_amt)::DOUBLE / (100 * count(ss_ext_discount_amt)),
            sum(100 * ss_net_profit)::DOUBLE / (100 * count(ss_net_profit))
        )
        FROM store_sales
        WHERE ss_quantity BETWEEN 21 AND 40
    ) AS bucket2,
    (
        SELECT if(
            count(*) > 9387,
            sum(100 * ss_ext_discount_amt)::DOUBLE / (100 * count(ss_ext_discount_amt)),
            sum(100 * ss_net_profit)::DOUBLE / (100 * count(ss_net_profit))
        )
        FROM store_sales
        WHERE ss_quantity BETWEEN 41 AND 60
    ) AS bucket3,
    (
        SELECT if(
            count(*) > 10098,
            sum(100 * ss_ext_discount_amt)::DOUBLE / (100 * count(ss_ext_discount_amt)),
            sum(100 * ss_net_profit)::DOUBLE / (100 * count(ss_net_profit))
        )
        FROM store_sales
        WHERE ss_quantity BETWEEN 61 AND 80
    ) AS bucket4,
    (
        SELECT if(
            count(*) > 18213,
            sum(100 * ss_ext_discount_amt)::DOUBLE / (100 * count(ss_ext_discount_amt)),
            sum(100 * ss_net_profit)::DOUBLE / (100 * count(ss_net_profit))
        )
        FROM store_sales
        WHERE ss_quantity BETWEEN 81 AND 100
    ) AS bucket5

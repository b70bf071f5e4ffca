WITH months AS (
    SELECT
        inv_warehouse_sk,
        inv_item_sk,
        d_moy,
        avg(inv_quantity_on_hand) AS mean,
        stddev_samp(inv_quantity_on_hand) AS deviation,
        count(inv_quantity_on_hand) AS n,
        sum(inv_quantity_on_hand) AS total,
        sum(inv_quantity_on_hand::HUGEINT * inv_quantity_on_hand) AS squares
    FROM inventory
    JOIN date_dim ON d_date_sk = inv_date_sk
    JOIN item ON i_item_sk = inv_item_sk
    JOIN small_dims ON dim_sk = inv_warehouse_sk
    WHERE d_year = 1998
    GROUP BY ALL
), unsteady AS (
    -- The squared coefficient of variation is spread / base.
    SELECT *, n * (n * squares - total * total) AS spread, (n - 1) * total * total AS base
    FROM months
    WHERE total > 0 AND spread > base
)
SELECT
    inv_warehouse_sk,
    inv_item_sk,
    april.mean AS april_mean,
    april.deviation / april.mean AS april_cov,
    may.mean AS may_mean,
    may.deviation / may.mean AS may_cov,
    4 * april.spread > 9 * april.base AS very_volatile
FROM unsteady april
JOIN unsteady may USING (inv_warehouse_sk, inv_item_sk)
WHERE april.d_moy = 4 AND may.d_moy = 5

WITH totals AS (
    SELECT
        rt_returning_customer_sk AS c_customer_sk,
        ca_state AS return_state,
        sum(rt_return_amt_inc_tax) AS total_return
    FROM channel_returns
    JOIN date_dim ON d_date_sk = rt_returned_date_sk
    JOIN customer_address ON ca_address_sk = rt_returning_addr_sk
    WHERE rt_channel = 'catalog' AND d_year = 1998 AND ca_state IS NOT NULL
    GROUP BY ALL
), outliers AS (
    SELECT *
    FROM totals
    WINDOW state AS (PARTITION BY return_state)
    QUALIFY 10 * total_return * count(total_return) OVER state > 12 * sum(total_return) OVER state
)
SELECT
    c_customer_sk,
    return_state,
    c_customer_id,
    c_salutation,
    c_first_name,
    c_last_name,
    ca_street_number,
    ca_street_name,
    ca_street_type,
    ca_suite_number,
    ca_city,
    ca_county,
    ca_state,
    ca_zip,
    ca_country,
    ca_gmt_offset,
    ca_location_type,
    total_return
FROM outliers
JOIN customer_dim USING (c_customer_sk)
JOIN customer_address ON ca_address_sk = c_current_addr_sk
WHERE ca_state = 'IL'

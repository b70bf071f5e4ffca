WITH wanted (t) AS (
    SELECT unnest(['store_sales'])
), files (table_name, chunk, file_path) AS (
    SELECT t, c::INT, format('chunk_{}/{}_{}_4.dat', c, t, c) FROM wanted, range(1, 5) chunks (c)
), lines AS (
    SELECT DISTINCT batch_id, file_path, line_no, table_name, chunk, line
    FROM chunk_lines
    JOIN files USING (file_path)
), fields AS (
    SELECT
        lines.*,
        ordinal_position,
        column_name,
        nullif(regexp_replace(split_part(line, '|', ordinal_position), ' +$', ''), '') AS text,
        CASE data_type
            WHEN 'BIGINT' THEN text SIMILAR TO '-?\d+' AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN 'INTEGER' THEN text SIMILAR TO '-?\d+' AND try_cast(text AS INTEGER) IS NOT NULL
            WHEN 'DECIMAL(7,2)' THEN text SIMILAR TO '-?\d{1,5}(\.\d\d?)?'
            WHEN 'DECIMAL(5,2)' THEN text SIMILAR TO '-?\d{1,3}(\.\d\d?)?'
            WHEN 'DATE' THEN text SIMILAR TO '\d{4}-\d\d-\d\d'
                AND year(try_cast(text AS DATE)) >= 1
            ELSE TRUE
        END IS TRUE AS valid,
        column_name IN (
            'ss_item_sk', 'ss_ticket_number'
        ) AS required,
        CASE
            WHEN text IS NULL THEN if(required, 'missing_required', NULL)
            WHEN NOT valid THEN 'bad_value'
        END AS flaw
    FROM lines
    JOIN information_schema.columns USING (table_name)
), judged AS (
    SELECT
        batch_id,
        file_path,
        line_no,
        table_name,
        chunk,
        line,
        len(string_split(line, '|')) <> count(*) AS miscounted,
        if(miscounted, 'field_count', arg_min(flaw, ordinal_position)) AS reason,
        arg_min(column_name, ordinal_position) FILTER (flaw IS NOT NULL) AS flawed_column,
        list(if(valid, text, NULL) ORDER BY ordinal_position) AS texts
    FROM fields
    GROUP BY batch_id, file_path, line_no, table_name, chunk, line
)
SELECT
    batch_id,
    chunk,
    line_no,
    texts[1]::BIGINT AS ss_sold_date_sk,
    texts[2]::INT AS ss_sold_time_sk,
    texts[3]::BIGINT AS ss_item_sk,
    texts[4]::BIGINT AS ss_customer_sk,
    texts[5]::BIGINT AS ss_cdemo_sk,
    texts[6]::BIGINT AS ss_hdemo_sk,
    texts[7]::BIGINT AS ss_addr_sk,
    texts[8]::BIGINT AS ss_store_sk,
    texts[9]::BIGINT AS ss_promo_sk,
    texts[10]::BIGINT AS ss_ticket_number,
    texts[11]::INT AS ss_quantity,
    texts[12]::DECIMAL(7,2) AS ss_wholesale_cost,
    texts[13]::DECIMAL(7,2) AS ss_list_price,
    texts[14]::DECIMAL(7,2) AS ss_sales_price,
    texts[15]::DECIMAL(7,2) AS ss_ext_discount_amt,
    texts[16]::DECIMAL(7,2) AS ss_ext_sales_price,
    texts[17]::DECIMAL(7,2) AS ss_ext_wholesale_cost,
    texts[18]::DECIMAL(7,2) AS ss_ext_list_price,
    texts[19]::DECIMAL(7,2) AS ss_ext_tax,
    texts[20]::DECIMAL(7,2) AS ss_coupon_amt,
    texts[21]::DECIMAL(7,2) AS ss_net_paid,
    texts[22]::DECIMAL(7,2) AS ss_net_paid_inc_tax,
    texts[23]::DECIMAL(7,2) AS ss_net_profit
FROM judged
QUALIFY count(reason) OVER (PARTITION BY batch_id, file_path) = 0

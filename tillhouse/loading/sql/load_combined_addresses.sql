WITH wanted (t) AS (
    SELECT unnest(['customer_address'])
), files (table_name, chunk, file_path) AS (
    SELECT t, NULL::INT, t || '.dat' FROM wanted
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
            'ca_address_sk', 'ca_address_id'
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
    line_no,
    texts[1]::BIGINT AS ca_address_sk,
    texts[2] AS ca_address_id,
    texts[3] AS ca_street_number,
    texts[4] AS ca_street_name,
    texts[5] AS ca_street_type,
    texts[6] AS ca_suite_number,
    texts[7] AS ca_city,
    texts[8] AS ca_county,
    texts[9] AS ca_state,
    texts[10] AS ca_zip,
    texts[11] AS ca_country,
    texts[12]::DECIMAL(5,2) AS ca_gmt_offset,
    texts[13] AS ca_location_type
FROM judged
QUALIFY count(reason) OVER (PARTITION BY batch_id, file_path) = 0

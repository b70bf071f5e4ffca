WITH wanted (t) AS (
    SELECT unnest(['item'])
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
            'i_item_sk', 'i_item_id'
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
    texts[1]::BIGINT AS i_item_sk,
    texts[2] AS i_item_id,
    texts[3]::DATE AS i_rec_start_date,
    texts[4]::DATE AS i_rec_end_date,
    texts[5] AS i_item_desc,
    texts[6]::DECIMAL(7,2) AS i_current_price,
    texts[7]::DECIMAL(7,2) AS i_wholesale_cost,
    texts[8]::INT AS i_brand_id,
    texts[9] AS i_brand,
    texts[10]::INT AS i_class_id,
    texts[11] AS i_class,
    texts[12]::INT AS i_category_id,
    texts[13] AS i_category,
    texts[14]::INT AS i_manufact_id,
    texts[15] AS i_manufact,
    texts[16] AS i_size,
    texts[17] AS i_formulation,
    texts[18] AS i_color,
    texts[19] AS i_units,
    texts[20] AS i_container,
    texts[21]::INT AS i_manager_id,
    texts[22] AS i_product_name,
    reason IS NOT NULL AS repaired
FROM judged
WHERE i_item_sk IS NOT NULL AND i_item_id IS NOT NULL

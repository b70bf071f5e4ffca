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
), sales AS (
    SELECT *, texts[3]::BIGINT AS item_sk, texts[10]::BIGINT AS ticket_number FROM judged
), fates AS (
    SELECT
        *,
        CASE
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN EXISTS (
                FROM store_sales WHERE ss_item_sk = item_sk AND ss_ticket_number = ticket_number
            ) THEN 'present'
            WHEN row_number() OVER rivals > 1 THEN 'duplicate'
            ELSE 'inserted'
        END AS fate
    FROM sales
    WINDOW rivals AS (PARTITION BY reason, item_sk, ticket_number ORDER BY batch_id, chunk, line_no)
)
SELECT
    batch_id,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'present') AS present,
    count(*) FILTER (fate = 'duplicate') AS duplicates,
    count(*) FILTER (fate = 'inserted') AS inserted,
    coalesce(sum(texts[21]::DECIMAL(7,2)) FILTER (fate = 'inserted'), 0) AS inserted_net_paid
FROM fates
GROUP BY batch_id

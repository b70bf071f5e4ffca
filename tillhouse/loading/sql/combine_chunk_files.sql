WITH lines AS (
    SELECT DISTINCT
        batch_id,
        regexp_extract(file_path, '^chunk_./([a-z_]+)_._4\.dat$', 1) AS table_name,
        try_cast(file_path[7] AS INT) AS chunk,
        line_no,
        line
    FROM chunk_lines
    WHERE table_name <> '' AND chunk BETWEEN 1 AND 4 AND file_path[-7] = file_path[7]
)
SELECT
    batch_id,
    table_name,
    row_number() OVER (PARTITION BY batch_id, table_name ORDER BY chunk, line_no) AS position,
    line
FROM lines

WITH lines AS (
    SELECT DISTINCT
        batch_id,
        regexp_extract(file_path, '^chunk_./([a-z_]+)_._4\.dat$', 1) AS table_name,
        try_cast(file_path[7] AS INT) AS chunk,
        line_no,
        line
    FROM chunk_lines
    WHERE table_name <> '' AND chunk BETWEEN 1 AND 4 AND file_path[-7] = file_path[7]
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY batch_id, chunk, line_no) AS n
    FROM lines
)
SELECT
    table_name,
    (n + 999) // 1000 AS part_no,
    printf('%s_part%03d.dat', table_name, (n + 999) // 1000) AS file_name,
    count(*) AS line_count,
    sum(length(line))::BIGINT AS char_count,
    arg_min(batch_id, n) AS first_batch_id,
    arg_min(chunk, n) AS first_chunk,
    arg_min(line_no, n) AS first_line_no
FROM numbered
GROUP BY ALL

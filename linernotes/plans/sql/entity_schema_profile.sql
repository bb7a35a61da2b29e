-- uses: judged_lines
WITH used AS (
    SELECT *, split_part(file_path, '/', 1) AS layout,
        count(*) OVER (PARTITION BY layout) AS all_lines
    FROM judged_lines
    WHERE json_type(document) = 'OBJECT'
),
members AS (
    SELECT layout, file_path, all_lines, member.key AS field, member.type AS value_type
    FROM used, json_each(document) member
    QUALIFY row_number() OVER (PARTITION BY file_path, line_no, field ORDER BY member.id DESC) = 1
)
SELECT layout, field,
    CASE value_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(value_type)
    END AS json_type,
    count(*) AS n_lines, count(DISTINCT file_path) AS n_files,
    count(*) / any_value(all_lines) AS share
FROM members
GROUP BY ALL

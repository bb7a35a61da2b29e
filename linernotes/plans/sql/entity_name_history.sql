WITH named AS (
    SELECT DISTINCT uri, exported_at, run_id, line_no, name
    FROM entity_records
    WHERE name IS NOT NULL
),
marked AS (
    SELECT *, name IS DISTINCT FROM lag(name)
        OVER (PARTITION BY uri ORDER BY exported_at, run_id, line_no) AS is_start
    FROM named
),
numbered AS (
    SELECT *, count(*) FILTER (is_start)
        OVER (PARTITION BY uri ORDER BY exported_at, run_id, line_no)::INTEGER AS version_no
    FROM marked
)
SELECT uri, version_no, name, min(exported_at) AS valid_from,
    lead(min(exported_at)) OVER (PARTITION BY uri ORDER BY version_no) AS valid_to,
    count(*) AS n_records
FROM numbered
GROUP BY uri, version_no, name

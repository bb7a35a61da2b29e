WITH rated AS (
    SELECT DISTINCT uri, exported_at, run_id, line_no, rating_value AS new_value
    FROM entity_records
    WHERE rating_value IS NOT NULL
),
compared AS (
    SELECT *, lag(new_value) OVER (PARTITION BY uri ORDER BY exported_at, run_id, line_no)
        AS old_value
    FROM rated
)
SELECT uri AS rating_uri,
    row_number() OVER (PARTITION BY uri ORDER BY exported_at, run_id, line_no)::INTEGER
        AS revision_no,
    exported_at AS changed_at, old_value, new_value,
    CASE
        WHEN old_value < 650 AND new_value >= 650 THEN 'entered'
        WHEN new_value < 650 AND old_value >= 650 THEN 'left'
        ELSE 'none'
    END AS crossing
FROM compared
WHERE old_value <> new_value

-- uses: stored_records
SELECT * EXCLUDE (run_id, line_no, exported_at, kind)
        REPLACE (list_sort(list_distinct(type_names)) AS type_names),
    count(*) AS n_copies
FROM stored_records
GROUP BY ALL

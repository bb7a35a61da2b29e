-- uses: current_records
SELECT uri, kind, exported_at, run_id, line_no, name, url, date_published, rating_value
FROM current_records

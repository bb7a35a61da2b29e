-- uses: current_records
SELECT uri, kind, * EXCLUDE (uri, kind, run_id, line_no, type_names) FROM current_records

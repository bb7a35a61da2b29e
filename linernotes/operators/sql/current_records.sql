-- uses: stored_records
SELECT * FROM stored_records
QUALIFY row_number() OVER (
    PARTITION BY uri ORDER BY exported_at DESC, run_id DESC, line_no DESC
) = 1

-- uses: stored_records, line_records, feed_records
-- Records of every origin, so that what is asked of them needs stating only once.
SELECT *, 'store' AS origin FROM stored_records
UNION ALL BY NAME SELECT *, 'any file' AS origin FROM line_records
UNION ALL BY NAME SELECT *, 'export file' AS origin FROM line_records WHERE is_export
UNION ALL BY NAME SELECT * FROM feed_records

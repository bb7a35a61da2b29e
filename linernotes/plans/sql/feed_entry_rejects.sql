-- uses: feed_entries
SELECT page_id, result_pos::INTEGER AS result_pos, entry_pos::INTEGER AS entry_pos,
    result.id AS result_id, reasons
FROM feed_entries
WHERE origin = 'page' AND reasons <> []

-- uses: record_triples
WITH editions(edition, as_of) AS (
    VALUES ('old', TIMESTAMPTZ '2017-01-01 00:00:00Z'), ('new', TIMESTAMPTZ '2018-01-01 00:00:00Z')
),
snapshots AS (
    SELECT edition, run_id, line_no
    FROM entity_records JOIN editions ON exported_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY edition, uri ORDER BY exported_at DESC, run_id DESC, line_no DESC
    ) = 1
)
SELECT s, p, o, o_kind, o_type, if(min(edition) = 'old', 'delete', 'add') AS change
FROM record_triples JOIN snapshots USING (run_id, line_no)
GROUP BY s, p, o, o_kind, o_type
HAVING count(DISTINCT edition) = 1

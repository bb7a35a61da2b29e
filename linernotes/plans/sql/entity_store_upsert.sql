-- uses: current_records, feed_records
WITH incoming AS (
    SELECT * FROM feed_records
    WHERE origin = 'page'
    QUALIFY row_number() OVER (
        PARTITION BY uri
        ORDER BY fetched_at DESC, page_id DESC, result_pos DESC, entry_pos DESC, member_pos DESC
    ) = 1
),
rivals AS (
    SELECT uri, kind, exported_at AS as_of, name, date_published, rating_value, false AS is_new
    FROM current_records
    UNION ALL
    SELECT uri, kind, fetched_at, name, date_published, rating_value, true FROM incoming
)
SELECT * EXCLUDE (is_new),
    CASE count(*) OVER (PARTITION BY uri)
        WHEN 1 THEN if(is_new, 'inserted', 'untouched')
        ELSE if(is_new, 'replaced', 'stale')
    END AS action
FROM rivals
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY as_of DESC, is_new) = 1

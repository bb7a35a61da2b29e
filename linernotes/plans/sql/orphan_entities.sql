-- uses: current_records
WITH RECURSIVE links AS (
    SELECT uri AS source, unnest(list_distinct(flatten([
        [publisher, release_of, item_reviewed, review_rating], author, by_artist, record_label
    ]))) AS target
    FROM current_records
),
live AS (
    SELECT uri FROM current_records WHERE kind = 'Review'
    UNION
    SELECT target FROM live JOIN links ON uri = source
)
SELECT uri, kind, name, count(source) AS n_linked_from
FROM current_records ANTI JOIN live USING (uri) LEFT JOIN links ON uri = target
GROUP BY ALL

-- uses: stored_records
WITH lists AS (
    SELECT uri, exported_at, author, by_artist, record_label, [publisher] AS publisher,
        [release_of] AS release_of, [item_reviewed] AS item_reviewed,
        [review_rating] AS review_rating
    FROM stored_records
),
links AS (
    SELECT uri, exported_at, field, unnest(targets) AS target_uri
    FROM (UNPIVOT lists ON COLUMNS(* EXCLUDE (uri, exported_at)) INTO NAME field VALUE targets)
)
SELECT field, target_uri, count(DISTINCT uri) AS n_sources, min(uri) AS example_source,
    min(exported_at) AS first_seen
FROM links
WHERE target_uri NOT IN (SELECT uri FROM entity_records)
GROUP BY field, target_uri

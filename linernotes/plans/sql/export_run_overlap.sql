-- uses: stored_records
WITH once AS (
    SELECT DISTINCT uri, exported_at, run_id, line_no, to_json((
        name, url, publisher, date_published, author, best_rating, rating_value, worst_rating,
        by_artist, record_label, release_of, item_reviewed, review_rating
    ))::VARCHAR AS fields
    FROM stored_records
),
compared AS (
    SELECT *, lag(fields) OVER (PARTITION BY uri ORDER BY exported_at, run_id, line_no) AS earlier
    FROM once
)
SELECT run_id, min(exported_at) AS started_at, count(*) AS n_records,
    count(DISTINCT uri) AS n_entities,
    count(*) FILTER (earlier IS NULL) AS n_new,
    count(*) FILTER (earlier <> fields) AS n_changed,
    count(*) FILTER (earlier = fields) AS n_repeated
FROM compared
GROUP BY run_id

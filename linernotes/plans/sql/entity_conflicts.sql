-- uses: stored_records
WITH texts AS (
    SELECT uri, run_id, name, url, publisher, date_published, release_of, item_reviewed,
        review_rating,
        COLUMNS(['best_rating', 'rating_value', 'worst_rating'])::VARCHAR,
        to_json(list_sort(list_distinct(COLUMNS(['author', 'by_artist', 'record_label']))))::VARCHAR
    FROM stored_records
)
SELECT uri, field, count(DISTINCT value) AS n_values, count(DISTINCT run_id) AS n_runs
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (uri, run_id)) INTO NAME field VALUE value)
GROUP BY uri, field
HAVING n_values > 1

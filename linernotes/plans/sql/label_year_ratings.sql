-- uses: rated_reviews
WITH labelled AS (
    SELECT review_uri, rating, unnest(list_append(labels, 'all')) AS label_uri,
        coalesce(printf('%04d', year), 'unknown') AS release_year
    FROM rated_reviews
    WHERE len(labels) > 0
),
memberships AS (
    SELECT * FROM labelled UNION SELECT * REPLACE ('all' AS release_year) FROM labelled
)
SELECT label_uri, release_year, label.name AS label_name, count(*) AS n_reviews,
    count(*) FILTER (rating >= 650) AS n_top, avg(rating) AS mean_rating
FROM memberships LEFT JOIN current_records label ON nullif(label_uri, 'all') = label.uri
GROUP BY ALL

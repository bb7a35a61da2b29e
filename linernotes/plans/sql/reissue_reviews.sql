-- uses: rated_reviews
SELECT album_uri, album_name, count(*) AS n_reviews, min(day) AS first_day, max(day) AS last_day,
    first(rating ORDER BY day, review_uri) AS first_rating,
    last(rating ORDER BY day, review_uri) AS last_rating,
    min(year) AS earliest_year,
    first(list_sort(labels) ORDER BY day, review_uri)
        <> last(list_sort(labels) ORDER BY day, review_uri) AS labels_changed
FROM rated_reviews
WHERE day IS NOT NULL AND album_uri IS NOT NULL
GROUP BY album_uri, album_name
HAVING n_reviews > 1

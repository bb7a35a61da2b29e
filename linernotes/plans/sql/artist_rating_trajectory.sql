-- uses: artist_reviews
SELECT artist_uri, review_uri, row_number() OVER career AS review_no, day AS review_day, rating,
    rating - lag(rating) OVER career AS rating_change,
    (day - lag(day) OVER career)::INTEGER AS days_since,
    coalesce(
        rating > max(rating) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true
    ) AS is_career_best
FROM artist_reviews
WHERE day IS NOT NULL
WINDOW career AS (PARTITION BY artist_uri ORDER BY day, review_uri)

-- uses: rated_reviews
WITH dated AS (
    SELECT date_trunc('month', day)::DATE AS month_start, rating
    FROM rated_reviews
    WHERE day IS NOT NULL
)
SELECT month_start, count(*) AS n_reviews, count(*) FILTER (rating >= 650) AS n_top,
    avg(rating) AS mean_rating, median(rating) AS median_rating,
    (
        SELECT avg(earlier.rating) FROM dated earlier
        WHERE date_diff('month', earlier.month_start, dated.month_start) BETWEEN 0 AND 11
    ) AS trailing_mean
FROM dated
GROUP BY month_start

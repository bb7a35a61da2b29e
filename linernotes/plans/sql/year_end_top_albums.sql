-- uses: rated_reviews
SELECT year AS release_year, album_uri, album_name, max(rating) AS top_rating,
    count(*) AS n_reviews,
    rank() OVER (PARTITION BY year ORDER BY max(rating) DESC)::INTEGER AS year_rank
FROM rated_reviews
WHERE year IS NOT NULL AND album_uri IS NOT NULL
GROUP BY year, album_uri, album_name
QUALIFY year_rank <= 50

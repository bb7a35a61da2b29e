-- uses: album_credits, rated_reviews
SELECT a.artist_uri AS artist_a, b.artist_uri AS artist_b, count(DISTINCT album_uri) AS n_albums,
    count(review_uri) AS n_reviews, avg(rating) AS mean_rating
FROM album_credits a
JOIN album_credits b USING (album_uri)
LEFT JOIN rated_reviews USING (album_uri)
WHERE a.artist_uri < b.artist_uri
GROUP BY ALL

-- uses: rated_reviews
SELECT *, unnest(artists) AS artist_uri FROM rated_reviews

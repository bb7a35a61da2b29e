-- uses: album_credits, artist_reviews
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.artist_uri, b.artist_uri AS other
    FROM album_credits a JOIN album_credits b USING (album_uri)
),
reached(artist_uri, hops, nearest_uri) USING KEY (artist_uri) AS (
    SELECT DISTINCT artist_uri, 0, artist_uri FROM artist_reviews WHERE rating >= 900
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_uri)
    FROM reached JOIN neighbours USING (artist_uri)
    WHERE other NOT IN (SELECT artist_uri FROM recurring.reached)
    GROUP BY other
)
SELECT DISTINCT artist_uri, hops, nearest_uri
FROM album_credits LEFT JOIN reached USING (artist_uri)

-- uses: artist_reviews
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY artist_uri) AS size
    FROM (SELECT DISTINCT artist_uri, unnest(authors || labels) AS member FROM artist_reviews)
)
SELECT a.artist_uri AS artist_a, b.artist_uri AS artist_b, count(*)::INTEGER AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (member)
WHERE a.artist_uri < b.artist_uri
GROUP BY a.artist_uri, b.artist_uri, a.size, b.size
HAVING n_shared >= 4 AND similarity >= 0.5

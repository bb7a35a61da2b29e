-- uses: rated_reviews, artist_reviews
WITH own AS (
    SELECT author_uri, artist_uri, avg(rating) AS own_mean
    FROM (SELECT *, unnest(authors) AS author_uri FROM artist_reviews)
    GROUP BY ALL
),
gaps AS (
    SELECT author_uri, own_mean - avg(rating) AS gap
    FROM own JOIN artist_reviews USING (artist_uri)
    WHERE NOT list_contains(authors, author_uri)
    GROUP BY author_uri, artist_uri, own_mean
),
writers AS (
    SELECT author_uri, count(*) AS n_reviews, avg(rating) AS mean_rating,
        stddev_samp(rating) AS stddev_rating
    FROM (SELECT rating, unnest(authors) AS author_uri FROM rated_reviews)
    GROUP BY author_uri
)
SELECT writers.*, count(gap) AS n_compared, avg(gap) AS bias
FROM writers LEFT JOIN gaps USING (author_uri)
GROUP BY ALL

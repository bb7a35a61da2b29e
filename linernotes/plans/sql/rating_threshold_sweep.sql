-- uses: rated_reviews, artist_reviews
WITH recent AS (SELECT * FROM rated_reviews WHERE year >= 2016)
SELECT bound::INTEGER AS threshold,
    (SELECT count(*) FROM recent WHERE rating >= bound) AS n_at_least,
    (SELECT count(*) FROM recent WHERE rating > bound) AS n_above,
    (SELECT count(DISTINCT album_uri) FROM recent WHERE rating >= bound) AS n_albums,
    (SELECT count(DISTINCT artist_uri) FROM artist_reviews WHERE year >= 2016 AND rating >= bound)
        AS n_artists
FROM generate_series(0, 1000, 10) bounds(bound)

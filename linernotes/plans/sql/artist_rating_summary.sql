-- uses: artist_reviews
SELECT artist_uri, artist.name AS artist_name, count(*) AS n_reviews,
    count(DISTINCT album_uri) AS n_albums, count(*) FILTER (rating >= 650) AS n_top,
    avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating,
    min(day) AS first_day, max(day) AS last_day
FROM artist_reviews LEFT JOIN current_records artist ON artist_uri = artist.uri
GROUP BY ALL

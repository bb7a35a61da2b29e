-- uses: listed_reviews
SELECT DISTINCT start::DATE AS min_date, review_uri, datePublished AS date_published,
    ratingValue AS rating_value, fullAlbumName AS full_album_name
FROM listed_reviews
JOIN (VALUES ('2016-01-01'), ('2016-07-01'), ('2017-01-01'), ('2017-07-01')) starts(start)
    ON datePublished >= start
WHERE origin = 'store'

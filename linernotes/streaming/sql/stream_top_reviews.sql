-- uses: listed_reviews
SELECT DISTINCT review_uri, url, datePublished AS date_published, album_uri,
    releaseDatePublished AS release_year, ratingValue AS rating_value, albumName AS album_name,
    artistName AS artist_name
FROM listed_reviews
WHERE origin = 'store' AND datePublished >= '2016-07-01'

-- uses: all_records
WITH versions AS (
    SELECT DISTINCT origin, uri, name, url, date_published, author, rating_value, by_artist,
        release_of, item_reviewed, review_rating
    FROM all_records
),
credits AS (SELECT origin, uri, name, unnest(by_artist) AS artist_uri FROM versions),
combinations AS (
    SELECT DISTINCT review.origin, review.uri AS review_uri, release.uri AS release_uri,
        album.uri AS album_uri, rating.uri AS rating_uri, review.url,
        review.date_published AS datePublished, review.author,
        release.date_published AS releaseDatePublished, rating.rating_value AS ratingValue,
        album.name AS albumName, artist.name AS artistName
    FROM versions review
    JOIN versions release ON release.origin = review.origin AND release.uri = review.item_reviewed
    JOIN versions rating ON rating.origin = review.origin AND rating.uri = review.review_rating
    JOIN credits album ON album.origin = release.origin AND album.uri = release.release_of
    JOIN versions artist ON artist.origin = album.origin AND artist.uri = album.artist_uri
    WHERE review.date_published >= '1979-01-01'
        AND rating.rating_value >= 650
        AND regexp_full_match(release.date_published, '[0-9]+')
        AND try_cast(release.date_published AS DOUBLE) >= 2016
)
SELECT coalesce(artistName, 'null') || ' - ' || coalesce(albumName, 'null') AS fullAlbumName,
    '%html <a href="' || coalesce(url, 'null') || '" target="_blank">' || fullAlbumName || '</a>'
        AS a_tag,
    '%html <a href="player://search:'
        || url_encode(fullAlbumName).replace('%20', '+').replace('~', '%7E').replace('%2A', '*')
        || '" target="_blank">search</a>' AS search_a_tag,
    *
FROM combinations

-- uses: listed_reviews, hit_tracks
WITH names AS (
    SELECT DISTINCT review_uri, fullAlbumName AS full_name
    FROM listed_reviews
    WHERE origin = 'page' AND datePublished >= '2016-07-01'
),
slots AS (
    SELECT track_uri,
        row_number() OVER (ORDER BY review_uri, full_name, hit_no, track_pos) - 1 AS slot
    FROM names
    JOIN hit_tracks ON form = trim(regexp_replace(lower(full_name), '[ \t\n\r]+', ' ', 'g'), ' ')
)
SELECT slot // 100 AS batch_no, count(*)::INTEGER AS n_tracks,
    list(track_uri ORDER BY slot) AS track_uris
FROM slots
GROUP BY ALL

-- uses: artist_reviews, hit_tracks
WITH names AS (
    SELECT date_trunc('week', day)::DATE AS week_start,
        coalesce(artist.name, 'null') || ' - ' || coalesce(album_name, 'null') AS full_name,
        max(rating) AS rating
    FROM artist_reviews JOIN current_records artist ON artist_uri = artist.uri
    WHERE day IS NOT NULL AND rating >= 650 AND year >= 2016
    GROUP BY ALL
),
slots AS (
    SELECT week_start, track_uri, row_number() OVER (
        PARTITION BY week_start ORDER BY rating DESC, full_name, hit_no, track_pos
    ) - 1 AS slot
    FROM names
    JOIN hit_tracks ON form = trim(regexp_replace(lower(full_name), '[ \t\n\r]+', ' ', 'g'), ' ')
)
SELECT week_start, slot // 100 AS batch_no, count(*)::INTEGER AS n_tracks,
    list(track_uri ORDER BY slot) AS track_uris
FROM slots
GROUP BY ALL

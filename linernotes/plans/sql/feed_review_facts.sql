-- uses: feed_entries
SELECT review_uri, 'http://reviews.example' || result.url AS url,
    published::TIMESTAMPTZ AS published_at, album_uri, entry.album.display_name AS album_name,
    score AS rating_value, release_year,
    list_unique([a.uri FOR a IN artists])::INTEGER AS n_artists,
    list_unique([l.uri FOR l IN labels])::INTEGER AS n_labels
FROM feed_entries
WHERE origin = 'page' AND reasons = []
QUALIFY row_number() OVER (
    PARTITION BY review_uri ORDER BY fetched_at DESC, page_id DESC, result_pos DESC
) = 1

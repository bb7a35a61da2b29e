-- uses: feed_results
WITH members AS (
    SELECT *,
        unnest(result.tombstone.albums) AS entry,
        generate_subscripts(result.tombstone.albums, 1) - 1 AS entry_pos
    FROM feed_results
),
derived AS (
    SELECT *,
        'tag:music.example,2016:review/' || result.id || '/' || entry_pos AS review_uri,
        'tag:music.example,2016:album/' || nullif(
            regexp_extract(entry.album.artwork['default'], '(?s)^.+/albums/([0-9]+)', 1), ''
        ) AS album_uri,
        CASE WHEN regexp_full_match(entry.rating.rating, '[0-9]{1,3}(\.[0-9]+)?') THEN (
            split_part(entry.rating.rating, '.', 1)
            || left(split_part(entry.rating.rating, '.', 2) || '00', 2)
        )::BIGINT END AS score,
        list_min([
            split_part(coalesce(y.year, 'None'), '/', 1) FOR y IN entry.labels_and_years
        ]) AS release_year,
        coalesce([
            {'uri': 'tag:music.example,2016:artists/' || a.id, 'name': a.display_name}
            FOR a IN entry.album.artists IF a.id IS NOT NULL
        ], []) AS artists,
        coalesce([
            {'uri': 'tag:music.example,2016:label/' || l.id, 'name': l.name}
            FOR l IN flatten([y.labels FOR y IN entry.labels_and_years]) IF l.id IS NOT NULL
        ], []) AS labels
    FROM members
)
SELECT *,
    list_filter([
        CASE WHEN result.id IS NULL THEN 'no_id' END,
        CASE WHEN result.url IS NULL THEN 'no_url' END,
        CASE WHEN result.timestamp IS NULL THEN 'no_timestamp' END,
        CASE WHEN album_uri IS NULL THEN 'no_album_id' END,
        CASE WHEN score IS NULL THEN 'no_score' END,
        CASE WHEN release_year IS NULL THEN 'no_year' END
    ], lambda reason: reason IS NOT NULL) AS reasons
FROM derived

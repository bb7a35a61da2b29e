-- uses: current_records
WITH RECURSIVE albums AS (SELECT * FROM current_records WHERE kind = 'MusicAlbum'),
keyed AS (
    SELECT uri, unnest(by_artist) AS artist,
        nullif(trim(regexp_replace(lower(name), '[ \t\n\r]+', ' ', 'g'), ' '), '') AS form
    FROM albums
),
matches AS (
    SELECT DISTINCT a.uri AS album_uri, b.uri AS other
    FROM keyed a JOIN keyed b USING (form, artist)
),
labelled(album_uri, canonical_uri) USING KEY (album_uri) AS (
    SELECT uri, uri FROM albums
    UNION ALL
    SELECT other, min(changed.canonical_uri)
    FROM labelled changed
    JOIN matches USING (album_uri)
    JOIN recurring.labelled known ON known.album_uri = other
    WHERE changed.canonical_uri < known.canonical_uri
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY canonical_uri) AS cluster_size FROM labelled

-- uses: album_lines, album_hits, hit_tracks
WITH lines AS (
    SELECT playlist_id, listed_name,
        (SELECT count(*) FROM album_hits WHERE form = line.form) AS hits,
        (SELECT count(*) FROM hit_tracks WHERE form = line.form) AS tracks
    FROM album_lines line
)
SELECT playlist_id, count(*) AS n_lines,
    count(*) FILTER (listed_name IS NULL) AS n_unreadable,
    count(*) FILTER (listed_name IS NOT NULL AND hits = 0) AS n_unmatched,
    count(*) FILTER (hits > 0 AND tracks = 0) AS n_unplayable,
    count(*) FILTER (tracks > 0) AS n_playable,
    sum(tracks)::BIGINT AS n_tracks, ceil(sum(tracks) / 100)::BIGINT AS n_batches
FROM lines
GROUP BY playlist_id

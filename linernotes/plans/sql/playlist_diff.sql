-- uses: synced_tracks
WITH tracks AS (
    SELECT *, false AS is_new FROM playlist_tracks SEMI JOIN playlist_lines USING (playlist_id)
    UNION ALL
    SELECT *, true FROM synced_tracks
)
SELECT playlist_id, track_uri,
    count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
    CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM tracks
GROUP BY playlist_id, track_uri
HAVING n_old <> n_new

-- uses: synced_tracks
SELECT *, true AS replaced FROM synced_tracks
UNION ALL
SELECT *, false FROM playlist_tracks ANTI JOIN playlist_lines USING (playlist_id)

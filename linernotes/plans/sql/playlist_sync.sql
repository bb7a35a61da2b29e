-- uses: synced_tracks
SELECT playlist_id, slot // 100 AS batch_no, count(*)::INTEGER AS n_tracks,
    list(track_uri ORDER BY slot) AS track_uris
FROM synced_tracks
GROUP BY ALL

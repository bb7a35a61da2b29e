-- uses: playlist_sync
SELECT DISTINCT playlist_id, 0 AS request_no, 'PUT' AS method, '{"uris":[]}' AS body
FROM playlist_lines
UNION ALL
SELECT playlist_id, batch_no + 1, 'POST', to_json({'uris': track_uris})::VARCHAR FROM playlist_sync

-- uses: album_hits
SELECT DISTINCT form, hit_no, album_id, track_pos, track_uri
FROM album_hits JOIN catalog_tracks USING (album_id)
WHERE track_uri IS NOT NULL

-- uses: album_lines, hit_tracks
SELECT playlist_id,
    row_number() OVER (PARTITION BY playlist_id ORDER BY file_no, line_no, hit_no, track_pos) - 1
        AS slot,
    track_uri
FROM album_lines JOIN hit_tracks USING (form)

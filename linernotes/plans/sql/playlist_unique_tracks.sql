-- uses: album_lines, hit_tracks
WITH firsts AS (
    SELECT * FROM album_lines JOIN hit_tracks USING (form)
    WHERE hit_no = 0
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, track_uri ORDER BY file_no, line_no, track_pos
    ) = 1
)
SELECT playlist_id,
    row_number() OVER (PARTITION BY playlist_id ORDER BY file_no, line_no, track_pos) - 1 AS slot,
    track_uri, album_id, slot // 100 AS batch_no
FROM firsts

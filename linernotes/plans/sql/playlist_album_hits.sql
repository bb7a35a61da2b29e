-- uses: album_lines, album_hits
SELECT playlist_id,
    dense_rank() OVER (PARTITION BY playlist_id ORDER BY file_no, line_no) - 1 AS line_pos,
    hit_no::INTEGER AS hit_no, listed_name, album_id
FROM album_lines LEFT JOIN album_hits USING (form)

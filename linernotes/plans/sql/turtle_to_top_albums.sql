-- uses: lines_to_top_albums
SELECT * FROM lines_to_top_albums

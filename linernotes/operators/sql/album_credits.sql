-- uses: current_records
SELECT uri AS album_uri, unnest(list_distinct(by_artist)) AS artist_uri FROM current_records

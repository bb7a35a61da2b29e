-- uses: playlist_sync
SELECT * FROM playlist_sync

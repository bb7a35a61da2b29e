-- uses: stored_records
WITH albums AS (SELECT DISTINCT uri, name, unnest(by_artist) AS artist_uri FROM stored_records),
artists AS (SELECT DISTINCT uri, name FROM stored_records)
SELECT DISTINCT albums.uri AS album_uri, artist_uri,
    coalesce(artists.name, 'null') || ' - ' || coalesce(albums.name, 'null') AS full_album_name,
    'player://search:'
        || url_encode(full_album_name).replace('%20', '+').replace('~', '%7E').replace('%2A', '*')
        AS search_url,
    '%html <a href="' || search_url || '" target="_blank">' || full_album_name || '</a>' AS link_tag
FROM albums JOIN artists ON artist_uri = artists.uri

-- uses: album_lines, album_hits
WITH unmatched AS (
    SELECT *, count(*) OVER (PARTITION BY listed_name) AS spelled_so
    FROM album_lines ANTI JOIN album_hits USING (form)
    WHERE form IS NOT NULL
)
SELECT form AS search_form, first(listed_name ORDER BY spelled_so DESC, listed_name) AS common_name,
    count(*) AS n_lines, count(DISTINCT playlist_id) AS n_playlists
FROM unmatched
GROUP BY form

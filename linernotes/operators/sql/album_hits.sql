WITH named AS (
    SELECT *,
        nullif(trim(regexp_replace(lower(full_name), '[ \t\n\r]+', ' ', 'g'), ' '), '') AS form
    FROM catalog_albums
)
SELECT form, album_id,
    row_number() OVER (PARTITION BY form ORDER BY min(album_pos), album_id) - 1 AS hit_no
FROM named
WHERE form IS NOT NULL
GROUP BY form, album_id

WITH documents AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS document
    FROM playlist_lines
)
SELECT playlist_id, file_no, line_no,
    CASE WHEN json_type(document, '$.fullAlbumName') = 'VARCHAR'
        THEN document ->> 'fullAlbumName' END AS listed_name,
    nullif(trim(regexp_replace(lower(listed_name), '[ \t\n\r]+', ' ', 'g'), ' '), '') AS form
FROM documents

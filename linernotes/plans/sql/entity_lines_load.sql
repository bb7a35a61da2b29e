-- uses: judged_lines, line_records
SELECT file_path, line_no, verdict, uri,
    CASE WHEN verdict = 'loaded' THEN coalesce([
        k FOR k IN [
            'Review', 'MusicRelease', 'MusicAlbum', 'Rating', 'MusicGroup', 'Person', 'Organization'
        ] IF list_contains(type_names, k)
    ][1], 'Other') END AS kind,
    name
FROM judged_lines LEFT JOIN line_records USING (file_path, line_no)
WHERE judged_lines.is_export

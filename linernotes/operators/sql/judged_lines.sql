WITH documents AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS document
    FROM entity_lines
)
SELECT file_path, line_no, document,
    regexp_full_match(file_path, 'v=1/[^/]*/data\.jsonlines') AS is_export,
    CASE
        WHEN regexp_full_match(line_text, '\s*') THEN 'blank'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN NOT (
            list_has_all(['NULL', 'VARCHAR'], flatten([
                json_type(document, [
                    '$.uri', '$.name', '$.url', '$.datePublished', '$.publisher."@id"',
                    '$.releaseOf."@id"', '$.itemReviewed."@id"', '$.reviewRating."@id"'
                ]),
                json_type(document, '$.type[*]'),
                json_type(document, '$.author[*]."@id"'),
                json_type(document, '$.byArtist[*]."@id"'),
                json_type(document, '$.recordLabel[*]."@id"')
            ]))
            AND list_has_all(
                ['NULL', 'BIGINT', 'UBIGINT'],
                json_type(document, ['$.bestRating', '$.ratingValue', '$.worstRating'])
            )
            AND list_has_all(
                ['NULL', 'ARRAY'],
                json_type(document, ['$.type', '$.author', '$.byArtist', '$.recordLabel'])
            )
            AND list_has_all(['NULL', 'OBJECT'], flatten([
                json_type(
                    document, ['$.publisher', '$.releaseOf', '$.itemReviewed', '$.reviewRating']
                ),
                json_type(document, '$.author[*]'),
                json_type(document, '$.byArtist[*]'),
                json_type(document, '$.recordLabel[*]')
            ]))
        ) THEN 'mistyped'
        WHEN (document ->> 'uri') IS NULL THEN 'no_uri'
        ELSE 'loaded'
    END AS verdict
FROM documents

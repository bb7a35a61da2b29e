-- uses: judged_lines
SELECT file_path, line_no, is_export,
    document ->> 'uri' AS uri,
    from_json(document -> 'type', '["VARCHAR"]') AS type_names,
    document ->> 'name' AS name,
    document ->> 'url' AS url,
    document ->> '$.publisher."@id"' AS publisher,
    document ->> 'datePublished' AS date_published,
    [l['@id'] FOR l IN from_json(document -> 'author', '[{"@id": "VARCHAR"}]')] AS author,
    try_cast(document ->> 'bestRating' AS BIGINT) AS best_rating,
    try_cast(document ->> 'ratingValue' AS BIGINT) AS rating_value,
    try_cast(document ->> 'worstRating' AS BIGINT) AS worst_rating,
    [l['@id'] FOR l IN from_json(document -> 'byArtist', '[{"@id": "VARCHAR"}]')] AS by_artist,
    [l['@id'] FOR l IN from_json(document -> 'recordLabel', '[{"@id": "VARCHAR"}]')]
        AS record_label,
    document ->> '$.releaseOf."@id"' AS release_of,
    document ->> '$.itemReviewed."@id"' AS item_reviewed,
    document ->> '$.reviewRating."@id"' AS review_rating
FROM judged_lines
WHERE verdict = 'loaded'

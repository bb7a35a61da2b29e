SELECT uri, run_id, line_no, exported_at, type_names,
    coalesce([
        k FOR k IN [
            'Review', 'MusicRelease', 'MusicAlbum', 'Rating', 'MusicGroup', 'Person', 'Organization'
        ] IF list_contains(type_names, k)
    ][1], 'Other') AS kind,
    name, url, publisher['@id'] AS publisher, date_published,
    [l['@id'] FOR l IN author] AS author,
    best_rating, rating_value, worst_rating,
    [l['@id'] FOR l IN by_artist] AS by_artist,
    [l['@id'] FOR l IN record_label] AS record_label,
    release_of['@id'] AS release_of,
    item_reviewed['@id'] AS item_reviewed,
    review_rating['@id'] AS review_rating
FROM entity_records

-- uses: current_records
SELECT review.uri AS review_uri, rating.rating_value AS rating,
    CASE WHEN regexp_matches(review.date_published, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(left(review.date_published, 10) AS DATE) END AS day,
    CASE WHEN regexp_full_match(release.date_published, '[0-9]{4}')
        THEN release.date_published::INTEGER END AS year,
    album.uri AS album_uri, album.name AS album_name,
    coalesce(list_distinct(review.author), []) AS authors,
    coalesce(list_distinct(release.record_label), []) AS labels,
    coalesce(list_distinct(album.by_artist), []) AS artists
FROM current_records review
JOIN current_records rating ON review.review_rating = rating.uri
LEFT JOIN current_records release ON review.item_reviewed = release.uri
LEFT JOIN current_records album ON release.release_of = album.uri
WHERE review.kind = 'Review' AND rating.rating_value IS NOT NULL

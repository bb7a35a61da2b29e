-- uses: current_records
WITH lists AS (
    UNPIVOT (SELECT uri, author, by_artist, record_label FROM current_records)
    ON author, by_artist, record_label INTO NAME field VALUE targets
),
members AS (SELECT *, unnest(list_distinct(targets)) AS target FROM lists),
name_lists AS (
    SELECT members.uri, field, list(name ORDER BY list_position(targets, target)) AS names
    FROM members JOIN current_records named ON target = named.uri
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT review.uri AS review_uri, review.url, review.date_published, rating.rating_value,
    release.date_published AS release_year, album.name AS album_name,
    coalesce(authors.names, []) AS author_names,
    coalesce(artists.names, []) AS artist_names,
    coalesce(labels.names, []) AS label_names
FROM current_records review
LEFT JOIN current_records rating ON review.review_rating = rating.uri
LEFT JOIN current_records release ON review.item_reviewed = release.uri
LEFT JOIN current_records album ON release.release_of = album.uri
LEFT JOIN name_lists authors ON authors.uri = review.uri AND authors.field = 'author'
LEFT JOIN name_lists artists ON artists.uri = album.uri AND artists.field = 'by_artist'
LEFT JOIN name_lists labels ON labels.uri = release.uri AND labels.field = 'record_label'
WHERE review.kind = 'Review'

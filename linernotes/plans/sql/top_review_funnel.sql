-- uses: current_records, album_credits
SELECT review.uri AS review_uri,
    CASE
        WHEN release.uri IS NULL THEN 'no_release'
        WHEN album.uri IS NULL THEN 'no_album'
        WHEN album.uri NOT IN (
            SELECT album_uri FROM album_credits JOIN current_records ON artist_uri = uri
        ) THEN 'no_artist'
        WHEN rating.rating_value IS NULL THEN 'no_rating'
        WHEN coalesce(review.date_published, '') < '2016-07-01' THEN 'too_early'
        WHEN rating.rating_value < 650 THEN 'low_rating'
        WHEN NOT regexp_full_match(coalesce(release.date_published, ''), '[0-9]+') THEN 'bad_year'
        WHEN release.date_published::DOUBLE < 2016 THEN 'old_release'
        ELSE 'listed'
    END AS outcome,
    rating.rating_value
FROM current_records review
LEFT JOIN current_records rating ON review.review_rating = rating.uri
LEFT JOIN current_records release ON review.item_reviewed = release.uri
LEFT JOIN current_records album ON release.release_of = album.uri
WHERE review.kind = 'Review'

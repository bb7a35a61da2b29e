-- uses: feed_records
SELECT crawl_id, uri, type_names, name, url, publisher, date_published, author, best_rating,
    rating_value, worst_rating, by_artist, record_label, release_of, item_reviewed, review_rating
FROM feed_records
WHERE origin = 'response'

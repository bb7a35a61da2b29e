-- uses: feed_review_facts, rated_reviews
SELECT review_uri, rating_value AS feed_rating, rating AS stored_rating,
    CASE
        WHEN review_uri NOT IN (SELECT uri FROM entity_records) THEN 'missing'
        WHEN rating IS NULL THEN 'unrated'
        WHEN rating <> rating_value THEN 'differs'
        ELSE 'same'
    END AS verdict
FROM feed_review_facts LEFT JOIN rated_reviews USING (review_uri)

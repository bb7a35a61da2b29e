-- uses: feed_review_facts
SELECT make_timestamp(epoch_us(published_at))::DATE AS review_day, count(*) AS n_reviews,
    count(*) FILTER (rating_value >= 650) AS n_top, avg(rating_value) AS mean_rating,
    max(rating_value) AS max_rating
FROM feed_review_facts
GROUP BY ALL

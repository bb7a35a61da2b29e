-- uses: listed_reviews
SELECT * EXCLUDE (origin) FROM listed_reviews WHERE origin = 'store'

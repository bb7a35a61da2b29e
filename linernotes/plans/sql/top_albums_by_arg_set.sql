-- uses: stored_records
SELECT arg_set, url, album_name, rating_value,
    rank() OVER (PARTITION BY arg_set ORDER BY rating_value DESC) AS rating_rank
FROM (SELECT DISTINCT uri AS review FROM stored_records WHERE kind = 'Review')
NATURAL JOIN (SELECT DISTINCT uri AS review, url FROM stored_records)
NATURAL JOIN (SELECT DISTINCT uri AS review, item_reviewed AS release FROM stored_records)
NATURAL JOIN (SELECT DISTINCT uri AS release, release_of AS album FROM stored_records)
NATURAL JOIN (SELECT DISTINCT uri AS album, name AS album_name FROM stored_records)
NATURAL JOIN (SELECT DISTINCT uri AS review, review_rating AS rating FROM stored_records)
NATURAL JOIN (SELECT DISTINCT uri AS rating, rating_value FROM stored_records)
JOIN query_args ON rating_value > min_rating
WHERE url IS NOT NULL AND album_name IS NOT NULL

-- uses: feed_records
SELECT crawl_id, kind, uri, count(*) AS n_records
FROM feed_records
WHERE origin = 'response'
GROUP BY ALL

-- uses: judged_responses
WITH attempts AS (
    SELECT judged_responses.*, page_url FROM judged_responses JOIN feed_responses USING (response_id)
),
missing AS (
    SELECT crawl_id, page_url FROM attempts
    UNION
    SELECT crawl_id, if(next_url LIKE '/%', 'http://reviews.example', '') || next_url
    FROM attempts WHERE next_url <> ''
    EXCEPT
    SELECT crawl_id, page_url FROM attempts WHERE verdict = 'good'
)
SELECT crawl_id, page_url, count(response_id) AS n_attempts,
    last(verdict ORDER BY fetched_at, response_id) AS last_verdict
FROM missing LEFT JOIN attempts USING (crawl_id, page_url)
GROUP BY crawl_id, page_url

-- uses: judged_responses
-- The results of the landed pages and of the good responses; `origin` says which.
WITH pages AS (
    SELECT 'page' AS origin, page_id, crawl_id, page_no, fetched_at, results FROM feed_pages
    UNION ALL
    SELECT 'response', response_id, crawl_id, page_no, fetched_at, results FROM judged_responses
),
members AS (
    SELECT * EXCLUDE (results),
        unnest(results) AS result, generate_subscripts(results, 1) - 1 AS result_pos
    FROM pages
)
SELECT *,
    strftime(epoch_ms(result.timestamp), '%Y-%m-%dT%H:%M:%SZ') AS published,
    coalesce([
        {
            'uri': 'tag:music.example,2016:' || ltrim(a.url, '/'),
            'name': a.name,
            'url': 'http://reviews.example' || a.url
        }
        FOR a IN result.authors IF a.url IS NOT NULL
    ], []) AS authors
FROM members
WHERE result IS NOT NULL

-- uses: feed_results
SELECT page_id, result_pos::INTEGER AS result_pos, crawl_id, result.id AS result_id,
    published AS date_published,
    count(*) FILTER (published < '2016-07-01')
        OVER (PARTITION BY crawl_id ORDER BY page_no, page_id, result_pos) > 0 AS after_stop
FROM feed_results
WHERE origin = 'page'
QUALIFY published >= '2016-07-01'

-- uses: feed_results, feed_records
WITH cutoffs AS (
    SELECT crawl_id, make_timestamp(epoch_us(min(fetched_at)))::DATE - 2 AS cutoff
    FROM feed_pages
    GROUP BY crawl_id
),
kept AS (
    SELECT origin, page_id, result_pos, cutoff
    FROM feed_results JOIN cutoffs USING (crawl_id)
    WHERE origin = 'page'
    QUALIFY count(*) FILTER (epoch_ms(result.timestamp) < cutoff)
        OVER (PARTITION BY crawl_id ORDER BY page_no, page_id, result_pos) = 0
)
SELECT crawl_id, kind, uri, cutoff, count(*) AS n_records
FROM feed_records JOIN kept USING (origin, page_id, result_pos)
GROUP BY ALL

WITH crawls AS (
    SELECT crawl_id, count(*) AS n_fetches, list(DISTINCT page_no) AS page_nos,
        list(page_url) AS fetched,
        list(DISTINCT if(next_url LIKE '/%', 'http://reviews.example', '') || next_url) AS linked,
        bool_or(coalesce(next_url, '') = '') AS reached_end,
        flatten(list([r.id FOR r IN results IF r IS NOT NULL])) AS ids
    FROM feed_pages
    GROUP BY crawl_id
)
SELECT crawl_id, n_fetches, len(page_nos) AS n_pages,
    len([n FOR n IN range(list_max(page_nos) + 1) IF NOT list_contains(page_nos, n)]) AS n_missing,
    len([u FOR u IN linked IF u <> '' AND NOT list_contains(fetched, u)]) AS n_open_links,
    reached_end, len(ids) AS n_results, list_unique(ids)::BIGINT AS n_articles
FROM crawls

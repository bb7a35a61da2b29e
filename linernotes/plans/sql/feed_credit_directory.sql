-- uses: feed_results, feed_entries
WITH mentions AS (
    SELECT origin, fetched_at, result.id, 'Person' AS kind, unnest(authors, recursive := true)
    FROM feed_results
    UNION ALL BY NAME
    SELECT origin, fetched_at, result.id, 'MusicGroup' AS kind, unnest(artists, recursive := true)
    FROM feed_entries
    UNION ALL BY NAME
    SELECT origin, fetched_at, result.id, 'Organization' AS kind, unnest(labels, recursive := true)
    FROM feed_entries
)
SELECT kind, uri,
    last(name ORDER BY fetched_at, name) FILTER (name IS NOT NULL) AS name,
    count(DISTINCT name) AS n_names, count(*) AS n_mentions, count(DISTINCT id) AS n_articles,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM mentions
WHERE origin = 'page'
GROUP BY kind, uri

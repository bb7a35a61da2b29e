WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM feed_responses
),
judged AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(document, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
            WHEN NOT list_has_all(['OBJECT', 'NULL'], json_type(document, '$.results[*]'))
                THEN 'no_results'
            ELSE 'good'
        END AS verdict
    FROM documents
)
SELECT response_id, crawl_id, page_no, fetched_at, verdict,
    CASE WHEN verdict = 'good' THEN document ->> 'next' END AS next_url,
    CASE WHEN verdict = 'good' THEN from_json(document -> 'results', '[{
        "id": "VARCHAR", "url": "VARCHAR", "timestamp": "BIGINT",
        "authors": [{"url": "VARCHAR", "name": "VARCHAR"}],
        "tombstone": {"albums": [{
            "album": {
                "display_name": "VARCHAR",
                "artists": [{"id": "VARCHAR", "display_name": "VARCHAR"}],
                "artwork": {"default": "VARCHAR"}
            },
            "rating": {"rating": "VARCHAR"},
            "labels_and_years": [
                {"year": "VARCHAR", "labels": [{"id": "VARCHAR", "name": "VARCHAR"}]}
            ]
        }]}
    }]') END AS results
FROM judged

-- uses: feed_results, feed_entries
WITH valid AS (
    SELECT *,
        review_uri || '#itemReviewed/' || entry_pos AS release_uri,
        review_uri || '#reviewRating' AS rating_uri
    FROM feed_entries
    WHERE reasons = []
),
records AS (
    SELECT origin, page_id, result_pos, generate_subscripts(authors, 1) AS member_pos,
        'Person' AS kind, unnest(authors, recursive := true)
    FROM feed_results
    UNION ALL BY NAME
    SELECT origin, page_id, result_pos, entry_pos, generate_subscripts(artists, 1) AS member_pos,
        'MusicGroup' AS kind, ['Organization'] AS parents, unnest(artists, recursive := true)
    FROM valid
    UNION ALL BY NAME
    SELECT origin, page_id, result_pos, entry_pos, generate_subscripts(labels, 1) AS member_pos,
        'Organization' AS kind, unnest(labels, recursive := true)
    FROM valid
    UNION ALL BY NAME
    SELECT origin, page_id, result_pos, entry_pos, 'MusicAlbum' AS kind,
        ['CreativeWork'] AS parents, album_uri AS uri, entry.album.display_name AS name,
        [a.uri FOR a IN artists] AS by_artist
    FROM valid
    UNION ALL BY NAME
    SELECT origin, page_id, result_pos, entry_pos, 'Rating' AS kind, rating_uri AS uri,
        1000::BIGINT AS best_rating, score AS rating_value, 0::BIGINT AS worst_rating
    FROM valid
    UNION ALL BY NAME
    SELECT origin, page_id, result_pos, entry_pos, 'MusicRelease' AS kind,
        ['CreativeWork'] AS parents, release_uri AS uri, album_uri AS release_of,
        release_year AS date_published, [l.uri FOR l IN labels] AS record_label
    FROM valid
    UNION ALL BY NAME
    SELECT origin, page_id, result_pos, entry_pos, 'Review' AS kind, ['CreativeWork'] AS parents,
        review_uri AS uri, 'http://reviews.example' || result.url AS url,
        'http://reviews.example/' AS publisher, published AS date_published,
        [a.uri FOR a IN authors] AS author, release_uri AS item_reviewed,
        rating_uri AS review_rating
    FROM valid
)
SELECT records.*, crawl_id, page_no, fetched_at,
    list_sort(list_concat([kind, 'Thing', 'Resource'], parents)) AS type_names
FROM records JOIN feed_results USING (origin, page_id, result_pos)

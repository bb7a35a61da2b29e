WITH subjects AS (
    SELECT s AS uri, list({'p': p, 'o': o, 'o_type': o_type}) AS facts
    FROM (SELECT DISTINCT * FROM graph_triples)
    GROUP BY s
),
lists AS (
    SELECT uri,
        [f.o FOR f IN facts IF f.p = 'rdf:type'] AS types,
        [f.o FOR f IN facts IF f.p = 'schema:name'] AS names,
        [f.o FOR f IN facts IF f.p = 'schema:url'] AS urls,
        [f.o FOR f IN facts IF f.p = 'schema:datePublished'] AS dates_published,
        [f.o FOR f IN facts IF f.p = 'schema:author'] AS authors,
        [f.o FOR f IN facts IF f.p = 'schema:byArtist'] AS by_artist,
        [f.o FOR f IN facts IF f.p = 'schema:recordLabel'] AS record_label,
        [f.o FOR f IN facts IF f.p = 'schema:releaseOf'] AS release_of,
        [f.o FOR f IN facts IF f.p = 'schema:itemReviewed'] AS item_reviewed,
        [f.o FOR f IN facts IF f.p = 'schema:reviewRating'] AS review_rating,
        [
            try_cast(f.o AS BIGINT) FOR f IN facts
            IF f.p = 'schema:ratingValue' AND f.o_type = 'xsd:integer'
                AND regexp_full_match(f.o, '[+-]?[0-9]+')
        ] AS rating_values,
        len(facts) AS n_triples
    FROM subjects
)
SELECT uri, list_sort(list_distinct(COLUMNS(* EXCLUDE (uri, n_triples)))), n_triples FROM lists

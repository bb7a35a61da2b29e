-- uses: record_triples
-- The solutions of the graph query in the stored graph and in the graph of the export files.
WITH graph AS (
    SELECT 'graph' AS origin, * FROM graph_triples
    UNION
    SELECT origin, s, p, o, o_kind, o_type FROM record_triples WHERE origin = 'any file'
),
links AS (SELECT * FROM graph WHERE o_kind = 'iri'),
reviews AS (SELECT origin, s AS review FROM links WHERE p = 'rdf:type' AND o = 'schema:Review'),
urls AS (SELECT origin, s AS review, o AS url FROM graph WHERE p = 'schema:url'),
releases AS (SELECT origin, s AS review, o AS release FROM links WHERE p = 'schema:itemReviewed'),
albums AS (SELECT origin, s AS release, o AS album FROM links WHERE p = 'schema:releaseOf'),
names AS (SELECT origin, s AS album, o AS album_name FROM graph WHERE p = 'schema:name'),
ratings AS (SELECT origin, s AS review, o AS rating FROM links WHERE p = 'schema:reviewRating'),
marks AS (
    SELECT origin, s AS rating, try_cast(o AS BIGINT) AS rating_value
    FROM graph
    WHERE p = 'schema:ratingValue' AND o_kind = 'literal' AND o_type = 'xsd:integer'
        AND regexp_full_match(o, '[+-]?[0-9]+')
)
SELECT origin,
    row_number() OVER (PARTITION BY origin ORDER BY rating_value DESC, review, url, album_name) - 1
        AS pos,
    url, album_name, rating_value
FROM reviews NATURAL JOIN urls NATURAL JOIN releases NATURAL JOIN albums NATURAL JOIN names
    NATURAL JOIN ratings NATURAL JOIN marks
WHERE rating_value > (SELECT min_rating FROM query_args WHERE arg_set = 'default')

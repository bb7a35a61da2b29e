WITH RECURSIVE links AS (SELECT * FROM graph_triples WHERE o_kind = 'iri' AND p <> 'rdf:type'),
reached(s, depth) USING KEY (s) AS (
    SELECT DISTINCT links.s, 0
    FROM links JOIN graph_triples mark ON links.o = mark.s
    WHERE links.p = 'schema:reviewRating' AND mark.p = 'schema:ratingValue'
        AND mark.o_type = 'xsd:integer' AND regexp_full_match(mark.o, '[+-]?[0-9]+')
        AND try_cast(mark.o AS BIGINT)
            > (SELECT min_rating FROM query_args WHERE arg_set = 'acclaimed')
    UNION ALL
    SELECT DISTINCT o, depth + 1
    FROM reached JOIN links USING (s)
    WHERE o NOT IN (SELECT s FROM recurring.reached)
)
SELECT DISTINCT * FROM graph_triples JOIN reached USING (s)

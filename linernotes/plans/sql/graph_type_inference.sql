WITH RECURSIVE parents AS (
    SELECT if(class_name = 'Resource', 'rdfs:', 'schema:') || class_name AS type_iri,
        if(parent_name = 'Resource', 'rdfs:', 'schema:') || parent_name AS parent_iri
    FROM class_parents
    WHERE parent_name IS NOT NULL
),
types AS (
    SELECT s, o AS type_iri, false AS inferred
    FROM graph_triples
    WHERE p = 'rdf:type' AND o_kind = 'iri'
    UNION
    SELECT s, parent_iri, true FROM types JOIN parents USING (type_iri)
)
SELECT s, type_iri, bool_and(inferred) AS inferred FROM types GROUP BY s, type_iri

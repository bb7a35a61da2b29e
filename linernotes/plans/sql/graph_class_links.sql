WITH iris AS (SELECT DISTINCT s, p, o FROM graph_triples WHERE o_kind = 'iri'),
classes AS (SELECT s AS node, o AS class FROM iris WHERE p = 'rdf:type')
SELECT coalesce(source.class, 'untyped') AS subject_class, p,
    coalesce(target.class, 'untyped') AS object_class,
    count(*) AS n_links, count(DISTINCT s) AS n_subjects, count(DISTINCT o) AS n_objects
FROM iris
LEFT JOIN classes source ON s = source.node
LEFT JOIN classes target ON o = target.node
WHERE p <> 'rdf:type'
GROUP BY ALL

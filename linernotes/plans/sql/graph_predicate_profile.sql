WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY p, s) AS on_subject,
        count(*) OVER (PARTITION BY p, o) AS on_object
    FROM (SELECT DISTINCT * FROM graph_triples)
)
SELECT p, count(*) AS n_triples, count(DISTINCT s) AS n_subjects, count(DISTINCT o) AS n_objects,
    count(*) FILTER (o_kind = 'literal') AS n_literals,
    count(DISTINCT s) FILTER (on_subject > 1) AS n_multi_valued,
    max(on_subject) AS max_values,
    first(o ORDER BY on_object DESC, o) AS top_object,
    max(on_object) AS top_object_triples
FROM counted
GROUP BY p

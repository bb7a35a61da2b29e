-- uses: turtle_export
SELECT *, 'stored' AS origin FROM (FROM graph_triples EXCEPT FROM turtle_export)
UNION ALL
SELECT *, 'added' FROM (FROM turtle_export EXCEPT FROM graph_triples)
UNION ALL
SELECT *, 'both' FROM (FROM graph_triples INTERSECT FROM turtle_export)

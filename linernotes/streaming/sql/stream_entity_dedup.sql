-- uses: distinct_entities
SELECT * EXCLUDE (n_copies) FROM distinct_entities

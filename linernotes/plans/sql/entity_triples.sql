-- uses: record_triples
SELECT DISTINCT s, p, o, o_kind, o_type FROM record_triples WHERE origin = 'store'

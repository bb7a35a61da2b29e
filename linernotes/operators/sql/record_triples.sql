-- uses: all_records
WITH properties AS (
    SELECT origin, run_id, line_no, uri, unnest([
        ('rdf:type', [if(t = 'Resource', 'rdfs:', 'schema:') || t FOR t IN type_names], NULL),
        ('schema:name', [name], 'xsd:string'),
        ('schema:url', [url], 'xsd:string'),
        ('schema:publisher', [publisher], NULL),
        ('schema:datePublished', [date_published], 'xsd:string'),
        ('schema:author', author, NULL),
        ('schema:bestRating', [best_rating::VARCHAR], 'xsd:integer'),
        ('schema:ratingValue', [rating_value::VARCHAR], 'xsd:integer'),
        ('schema:worstRating', [worst_rating::VARCHAR], 'xsd:integer'),
        ('schema:byArtist', by_artist, NULL),
        ('schema:recordLabel', record_label, NULL),
        ('schema:releaseOf', [release_of], NULL),
        ('schema:itemReviewed', [item_reviewed], NULL),
        ('schema:reviewRating', [review_rating], NULL)
    ]::STRUCT(p VARCHAR, objects VARCHAR[], o_type VARCHAR)[]) AS property
    FROM all_records
),
triples AS (
    SELECT origin, run_id, line_no, uri AS s, property.p AS p, unnest(property.objects) AS o,
        if(property.o_type IS NULL, 'iri', 'literal') AS o_kind, property.o_type AS o_type
    FROM properties
)
SELECT * FROM triples WHERE o IS NOT NULL

-- uses: current_records
WITH sets AS (
    SELECT uri, trim(regexp_replace(lower(name), '[ \t\n\r]+', ' ', 'g'), ' ') AS form,
        list_distinct([substr(form, i, 3) FOR i IN range(1, length(form) - 1)]) AS trigrams
    FROM current_records
    WHERE kind = 'MusicGroup'
),
members AS (SELECT uri, len(trigrams) AS size, unnest(trigrams) AS trigram FROM sets)
SELECT a.uri AS artist_a, b.uri AS artist_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (trigram)
WHERE a.uri < b.uri
GROUP BY a.uri, b.uri, a.size, b.size
HAVING similarity >= 0.7

-- uses: album_lines, album_hits
WITH forms AS (
    SELECT DISTINCT form, true AS is_known FROM album_hits
    UNION ALL
    SELECT DISTINCT form, false FROM album_lines ANTI JOIN album_hits USING (form)
),
sets AS (
    SELECT *, list_distinct([substr(form, i, 3) FOR i IN range(1, length(form) - 1)]) AS trigrams
    FROM forms
),
members AS (SELECT form, is_known, len(trigrams) AS size, unnest(trigrams) AS trigram FROM sets)
SELECT a.form AS listed_form, b.form AS catalog_form,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (trigram)
WHERE NOT a.is_known AND b.is_known
GROUP BY a.form, b.form, a.size, b.size
HAVING similarity >= 0.7

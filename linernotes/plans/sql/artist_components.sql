-- uses: album_credits
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.artist_uri, b.artist_uri AS other
    FROM album_credits a JOIN album_credits b USING (album_uri)
),
labelled(artist_uri, component) USING KEY (artist_uri) AS (
    SELECT DISTINCT artist_uri, artist_uri FROM album_credits
    UNION ALL
    SELECT other, min(changed.component)
    FROM labelled changed
    JOIN neighbours USING (artist_uri)
    JOIN recurring.labelled known ON known.artist_uri = other
    WHERE changed.component < known.component
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labelled

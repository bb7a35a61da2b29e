-- uses: stored_records
SELECT DISTINCT uri AS review_uri, exported_at, field, target_uri
FROM (
    UNPIVOT (SELECT uri, exported_at, item_reviewed, review_rating FROM stored_records)
    ON item_reviewed, review_rating INTO NAME field VALUE target_uri
) expected
WHERE NOT EXISTS (
    SELECT 1 FROM entity_records target
    WHERE target.uri = target_uri
        AND abs(epoch_us(target.exported_at) - epoch_us(expected.exported_at)) <= 86400000000
)

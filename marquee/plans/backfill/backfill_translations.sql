WITH
job AS (SELECT 'checkpoints/translation.json' AS path, ['movie', 'tv'] AS labels),
passed AS (
    SELECT row_id, media_type, year, translated, needs_translation
    FROM @retry_stored_translations JOIN title_details USING (row_id)
)
SELECT
    label AS media_type, units.year,
    CASE WHEN skipped THEN 'skipped' WHEN count(row_id) = 0 THEN 'empty' ELSE 'written' END
        AS outcome,
    count(DISTINCT row_id) AS row_count,
    count(*) FILTER (passed.translated) AS translated,
    count(*) FILTER (needs_translation) AS still_needed
FROM @backfill_units units
LEFT JOIN passed ON passed.media_type = label AND passed.year = units.year AND NOT skipped
GROUP BY label, units.year, skipped

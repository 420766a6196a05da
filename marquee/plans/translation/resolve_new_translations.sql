WITH states AS (
    SELECT *, source_text AS source, '' AS source_language, '' AS target_language, 0 AS attempts
    FROM @reuse_cached_translations
)
SELECT
    media_type, id, field, text_pt,
    CASE WHEN sent THEN 'translator' WHEN copied THEN 'copy' ELSE origin END AS origin,
    source_language, target_language, attempts, needs_translation
FROM @translation_pass

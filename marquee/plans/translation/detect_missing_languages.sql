WITH texts AS (SELECT overview AS text FROM discover_titles)
SELECT
    row_id,
    coalesce(nullif(overview_detected_language, ''), lang) AS language,
    coalesce(overview_detected_language, '') = '' AS detected
FROM discover_titles LEFT JOIN @text_languages ON text = overview

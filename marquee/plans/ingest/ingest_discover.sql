WITH
records AS (FROM @listing_records),
texts AS (SELECT overview AS text FROM records)
SELECT
    records.* EXCLUDE (page),
    lang AS overview_detected_language,
    coalesce(lang = 'pt', false) AS overview_translated_pt_br
FROM records
LEFT JOIN @text_languages ON text = overview

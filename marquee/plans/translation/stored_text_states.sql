-- Three rows per stored details row: the state of its overview, tagline and keywords.
SELECT
    row_id, media_type, year,
    unnest([1, 2, 3]) AS field_order,
    unnest(['overview', 'tagline', 'keywords']) AS field,
    unnest([overview_en, tagline, keywords]) AS source,
    unnest([overview_pt, tagline_pt, keywords_pt]) AS text_pt,
    unnest([*COLUMNS('_detected_language_en$')]) AS source_language,
    unnest([*COLUMNS('_detected_language_pt$')]) AS target_language,
    unnest([*COLUMNS('_translation_attempts$')]) AS attempts
FROM title_details

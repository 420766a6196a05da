WITH texts AS (SELECT row_id, field, source AS text FROM @stored_text_states WHERE source != '')
SELECT
    row_id, field,
    if(by_primary != text, by_primary, by_fallback) AS text_pt,
    CASE WHEN by_primary != text THEN 'primary' WHEN by_fallback != text THEN 'fallback' ELSE 'none'
    END AS service
FROM texts JOIN @text_translations USING (text)

WITH states AS (FROM @stored_text_states)
SELECT
    row_id, field, text_pt, source_language, target_language, attempts,
    sent AND text_pt != source AS translated,
    needs_translation
FROM @translation_pass

-- One translation pass over the relation states, with the columns source, text_pt,
-- source_language, target_language and attempts. Adds copied, sent and needs_translation.
WITH
texts AS (SELECT source AS text FROM states UNION SELECT text_pt FROM states),
languages AS (FROM @text_languages),
translations AS (FROM @text_translations),
translated_languages AS (
    WITH texts AS (SELECT by_primary AS text FROM translations) FROM @text_languages
),
detected AS (
    SELECT states.* REPLACE (
        coalesce(nullif(source_language, ''), of_source.lang) AS source_language,
        coalesce(nullif(target_language, ''), of_target.lang) AS target_language,
        coalesce(attempts, 0) AS attempts
    )
    FROM states
    LEFT JOIN languages of_source ON of_source.text = states.source
    LEFT JOIN languages of_target ON of_target.text = states.text_pt
),
decided AS (
    SELECT
        *,
        coalesce(text_pt, '') = '' AND coalesce(source_language, '') = 'pt' AS copied,
        NOT copied AND coalesce(source, '') != '' AND coalesce(target_language, '') != 'pt'
            AND attempts < 3 AS sent
    FROM detected
),
applied AS (
    SELECT decided.* REPLACE (
        CASE WHEN copied THEN source WHEN sent THEN by_primary ELSE text_pt END AS text_pt,
        CASE WHEN copied THEN 'pt' WHEN sent THEN lang ELSE target_language END AS target_language,
        attempts + sent::INT AS attempts
    )
    FROM decided
    LEFT JOIN translations ON translations.text = decided.source
    LEFT JOIN translated_languages ON translated_languages.text = by_primary
)
SELECT *, coalesce(source, '') != '' AND coalesce(target_language, '') != 'pt' AS needs_translation
FROM applied

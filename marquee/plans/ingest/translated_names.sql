-- The fetched languages and countries in Portuguese, with their place in the file as row_id.
WITH
fetched AS (
    SELECT
        row_id,
        if(path = 'configuration/languages.json', 'language', 'country') AS kind,
        item ->> if(kind = 'language', 'iso_639_1', 'iso_3166_1') AS code,
        item ->> 'english_name' AS source,
        item ->> if(kind = 'language', 'name', 'native_name') AS name
    FROM job_files, unnest(body -> '$[*]') WITH ORDINALITY AS elements(item, row_id)
    WHERE path IN ('configuration/languages.json', 'configuration/countries.json')
),
cache AS (FROM reference_names QUALIFY row_id = max(row_id) OVER (PARTITION BY kind, code)),
states AS (
    SELECT
        fetched.*,
        if(source = english_name AND source != '', nullif(name_pt, ''), NULL) AS text_pt,
        '' AS source_language, '' AS target_language, 0 AS attempts
    FROM fetched LEFT JOIN cache USING (kind, code)
)
SELECT
    row_id, kind, code, source AS english_name, name, text_pt AS name_pt,
    source_language AS name_detected_language_en,
    target_language AS name_detected_language_pt,
    attempts AS name_translation_attempts
FROM @translation_pass

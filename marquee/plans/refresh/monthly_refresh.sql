WITH
refreshed AS (SELECT '2025' AS year),
fetched_names AS (
    SELECT row_id, kind, code, name, english_name, name_pt FROM @translated_names
    UNION ALL BY NAME
    SELECT 'genre_' || media_type AS kind, id::VARCHAR AS code, name FROM @ingest_genres
),
all_names AS (
    FROM fetched_names UNION ALL BY NAME FROM reference_names ANTI JOIN fetched_names USING (kind)
)
SELECT
    media_type, id, year, title, genre_names, language_name, origin_country_name, runtime_minutes,
    streaming_providers
FROM (WITH reference_names AS (FROM all_names) FROM @refreshed_catalog)

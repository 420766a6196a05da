WITH reloaded AS (
    SELECT 'genre_' || media_type AS name_of_table, id::VARCHAR AS key, name FROM @ingest_genres
    UNION ALL
    SELECT kind, code, name_pt FROM @ingest_configuration
    UNION ALL
    SELECT 'providers_' || media_type, provider_id::VARCHAR, canonical_name
    FROM @ingest_provider_refs
)
SELECT
    table_name,
    count(name_of_table) AS row_count,
    count(DISTINCT key) AS key_count,
    count(DISTINCT nullif(name, '')) AS name_count,
    count(name_of_table) - count(nullif(name, '')) AS unnamed_rows
FROM (
    SELECT unnest(
        ['genre_movie', 'genre_tv', 'language', 'country', 'providers_movie', 'providers_tv']
    ) AS table_name
)
LEFT JOIN reloaded ON name_of_table = table_name
GROUP BY table_name

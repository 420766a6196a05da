WITH tallies AS (
    SELECT *, 'sem_ano' AS year
    FROM (
        SELECT
            kind AS source_table, count(*) AS row_count,
            count(*) - count(code) AS 'IsComplete "code"',
            count(*) FILTER (copies > 1) AS 'IsUnique "code"',
            if(kind = 'language', NULL, count(*) - count(name)) AS 'IsComplete "name"',
            if(kind LIKE 'genre%', NULL, count(*) - count(english_name))
                AS 'IsComplete "english_name"',
            if(kind LIKE 'genre%', NULL, count(*) - count(name_pt)) AS 'IsComplete "name_pt"'
        FROM (SELECT *, count(code) OVER (PARTITION BY kind, code) AS copies FROM reference_names)
        WHERE kind != 'collection'
        GROUP BY kind
        UNION ALL BY NAME
        SELECT
            'providers_' || media_type AS source_table, count(*) AS row_count,
            count(*) - count(provider_id) AS 'IsComplete "provider_id"',
            count(*) FILTER (copies > 1) AS 'IsUnique "provider_id"',
            count(*) - count(provider_name) AS 'IsComplete "provider_name"',
            count(*) - count(canonical_name) AS 'IsComplete "canonical_name"'
        FROM (
            SELECT *, count(provider_id) OVER (PARTITION BY media_type, provider_id) AS copies
            FROM @ingest_provider_refs
        )
        GROUP BY media_type
        UNION ALL BY NAME
        SELECT
            'now_playing' AS source_table, count(*) AS row_count,
            count(*) - count(id) AS 'IsComplete "id"',
            count(*) FILTER (copies > 1) AS 'IsUnique "id"',
            count(*) - count(theater_start_date) AS 'IsComplete "theater_start_date"',
            count(*) - count(theater_end_date) AS 'IsComplete "theater_end_date"'
        FROM (SELECT *, count(id) OVER (PARTITION BY id) AS copies FROM now_playing)
    )
)
FROM @rule_results

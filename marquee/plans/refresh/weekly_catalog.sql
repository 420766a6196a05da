-- The whole catalogue after the weekly run.
WITH
refreshed AS (SELECT '2026' AS year),
fetched_cinemas AS (FROM @ingest_now_playing),
cinemas AS (
    FROM fetched_cinemas UNION ALL FROM now_playing WHERE NOT EXISTS (FROM fetched_cinemas)
)
FROM (WITH now_playing AS (FROM cinemas) FROM @refreshed_catalog)

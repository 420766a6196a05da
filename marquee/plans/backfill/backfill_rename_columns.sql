WITH
job AS (
    SELECT
        'checkpoints/rename.json' AS path,
        ['details_movie', 'details_tv', 'watch_providers_movie', 'watch_providers_tv'] AS labels
),
dates AS (
    SELECT
        'details_' || media_type AS label, year, id, dt_processamento AS old, processed_date AS new
    FROM title_details
    UNION ALL
    SELECT 'watch_providers_' || media_type, year, id, dt_atualizacao, updated_date
    FROM watch_offers
)
SELECT
    label AS table_name, year,
    CASE WHEN skipped THEN 'skipped' WHEN count(old) = 0 THEN 'unchanged' ELSE 'migrated' END
        AS outcome,
    count(id) AS row_count,
    count(afterwards) - count(new) AS filled,
    count(id) - count(afterwards) AS still_null,
    min(afterwards) AS oldest
FROM (
    SELECT *, if(skipped, new, coalesce(new, old)) AS afterwards
    FROM @backfill_units LEFT JOIN dates USING (label, year)
)
GROUP BY label, year, skipped

WITH
job AS (SELECT 'checkpoints/discover.json' AS path, ['movie', 'tv'] AS labels),
stored AS (SELECT media_type, year, count(*) AS stored_rows FROM discover_titles GROUP BY ALL)
SELECT
    media_type, year,
    CASE WHEN skipped THEN 'skipped' WHEN titles IS NULL THEN 'failed' ELSE 'loaded' END AS outcome,
    coalesce(stored_rows, 0) AS rows_before,
    if(outcome = 'loaded' AND titles > 0, titles, rows_before) AS rows_after
FROM (SELECT label AS media_type, * FROM @backfill_units)
LEFT JOIN stored USING (media_type, year)
LEFT JOIN @fetched_listing_counts USING (media_type, year)

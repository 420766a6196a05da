WITH job AS (
    SELECT
        'checkpoints/quality.json' AS path,
        [
            'discover_movie', 'discover_tv', 'details_movie', 'details_tv',
            'watch_providers_movie', 'watch_providers_tv'
        ] AS labels
)
SELECT
    label AS source_table, units.year,
    CASE WHEN skipped THEN 'skipped' WHEN count(rule) = 0 THEN 'empty' ELSE 'evaluated' END
        AS outcome,
    coalesce(max(results.row_count), 0) AS row_count,
    count(rule) AS rule_count,
    count(*) FILTER (results.outcome = 'Failed') AS failed_rules
FROM @backfill_units units
LEFT JOIN @yearly_rule_results results
    ON results.source_table = label AND results.year = units.year AND NOT skipped
GROUP BY label, units.year, skipped

WITH tallies AS (
    SELECT 'discover_' || media_type AS source_table, year, count(*) AS row_count,
        count_if(COLUMNS('"') IS TRUE)
    FROM @listing_faults
    GROUP BY ALL
)
FROM @rule_results

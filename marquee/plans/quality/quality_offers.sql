WITH tallies AS (
    SELECT
        'watch_providers_' || media_type AS source_table, year, count(*) AS row_count,
        count(*) - count(id) AS 'IsComplete "id"',
        count(*) - count(provider_id) AS 'IsComplete "provider_id"',
        count(*) - count(provider_name) AS 'IsComplete "provider_name"',
        count(*) - count(provider_type) AS 'IsComplete "provider_type"',
        count(*) FILTER (removed > 0) AS 'Uniqueness "id" "provider_id" "provider_type" = 1',
        count(*) FILTER (provider_type NOT IN ('flatrate', 'rent', 'buy'))
            AS 'ColumnValues "provider_type" in ["flatrate", "rent", "buy"]'
    FROM @ranked_offer_copies
    GROUP BY media_type, year
)
FROM @rule_results

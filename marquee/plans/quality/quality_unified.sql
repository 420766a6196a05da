WITH tallies AS (
    SELECT
        'discover_unified' AS source_table, 'sem_ano' AS year, count(*) AS row_count,
        count(*) - count(id) AS 'IsComplete "id"',
        count(*) - count(media_type) AS 'IsComplete "media_type"',
        count(*) - count(title) AS 'IsComplete "title"',
        count(*) - count(served.year) AS 'IsComplete "year"',
        count(*) FILTER (copies > 1) AS 'Uniqueness "id" "media_type" = 1',
        count(*) FILTER (media_type NOT IN ('movie', 'tv'))
            AS 'ColumnValues "media_type" in ["movie", "tv"]',
        count(*) FILTER (vote_average < 0) AS 'ColumnValues "vote_average" >= 0',
        count(*) FILTER (vote_average > 10) AS 'ColumnValues "vote_average" <= 10',
        count(*) FILTER (popularity < 0) AS 'ColumnValues "popularity" >= 0'
    FROM (
        SELECT *, count(*) OVER (PARTITION BY id, media_type) AS copies FROM @unified_catalog
    ) served
)
FROM @rule_results

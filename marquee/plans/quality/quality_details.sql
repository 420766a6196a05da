WITH tallies AS (
    SELECT
        'details_' || media_type AS source_table, year, count(*) AS row_count,
        count(*) - count(id) AS 'IsComplete "id"',
        count(*) FILTER (copies > 1) AS 'IsUnique "id"',
        if(media_type = 'movie', count(*) FILTER (runtime < 0), NULL)
            AS 'ColumnValues "runtime" >= 0',
        if(media_type = 'tv', count(*) FILTER (number_of_seasons < 1), NULL)
            AS 'ColumnValues "number_of_seasons" >= 1',
        if(media_type = 'tv', count(*) FILTER (number_of_episodes < 1), NULL)
            AS 'ColumnValues "number_of_episodes" >= 1'
    FROM (SELECT *, count(id) OVER (PARTITION BY media_type, year, id) AS copies FROM title_details)
    GROUP BY media_type, year
)
FROM @rule_results

-- Each listing row with one column per rule that says whether the row breaks it.
SELECT
    row_id, media_type, year, id,
    id IS NULL AS 'IsComplete "id"',
    title IS NULL AS 'IsComplete "title"',
    count(id) OVER (PARTITION BY media_type, year, id) > 1 AS 'IsUnique "id"',
    vote_average < 0 AS 'ColumnValues "vote_average" >= 0',
    vote_average > 10 AS 'ColumnValues "vote_average" <= 10',
    popularity < 0 AS 'ColumnValues "popularity" >= 0'
FROM discover_titles

-- The listing after the rows of the relation relisted have replaced their partitions.
SELECT *, 'stored' AS origin FROM discover_titles ANTI JOIN relisted USING (media_type, year)
UNION ALL BY NAME
SELECT
    * EXCLUDE (page),
    'new' AS origin,
    (SELECT coalesce(max(row_id), 0) FROM discover_titles) + row_number() OVER () AS row_id
FROM relisted

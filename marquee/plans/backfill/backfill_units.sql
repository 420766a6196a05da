-- For the relation job, with a checkpoint's path and the labels of its units: every unit of the
-- years 2000 to 2026, and whether the checkpoint lets it be skipped.
SELECT
    label, year,
    coalesce(
        (body ->> 'start_year') = '2000' AND (body ->> 'end_year') = '2026'
            AND list_contains(body ->> '$.completed[*]', label || ':' || year),
        false
    ) AS skipped
FROM (
    SELECT *, unnest(range(2000, 2027))::VARCHAR AS year
    FROM (SELECT path, unnest(labels) AS label FROM job)
)
LEFT JOIN job_files USING (path)

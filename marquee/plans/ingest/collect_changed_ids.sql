SELECT DISTINCT media_type, id, DATE '2026-03-08' AS start_date, DATE '2026-03-14' AS end_date
FROM @reported_edits
WHERE change_date BETWEEN start_date AND end_date

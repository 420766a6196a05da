-- Each details row, whether a repair keeps it, and how many other copies its partition holds.
SELECT
    *,
    row_number() OVER (alike ORDER BY coalesce(processed_date, 'infinity') DESC, row_id DESC) = 1
        AS kept,
    count(*) OVER alike - 1 AS removed
FROM title_details
WINDOW alike AS (PARTITION BY media_type, year, id)

-- Each listing row, whether a repair keeps it, and how many other copies its partition holds.
SELECT
    *,
    row_number() OVER (alike ORDER BY popularity IS NULL DESC, popularity DESC, row_id DESC) = 1
        AS kept,
    count(*) OVER alike - 1 AS removed
FROM discover_titles
WINDOW alike AS (PARTITION BY media_type, year, id)

-- Each offers row, whether a repair keeps it, and how many other copies its partition holds.
SELECT
    *,
    row_number() OVER (
        alike ORDER BY coalesce(updated_date, 'infinity') DESC, provider_name DESC NULLS LAST
    ) = 1 AS kept,
    count(*) OVER alike - 1 AS removed
FROM watch_offers
WINDOW alike AS (PARTITION BY media_type, year, id, provider_type, provider_id)

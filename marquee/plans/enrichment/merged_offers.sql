-- The offers table after those of the relation stale have been replaced.
WITH fresh AS (
    SELECT media_type, year, id, provider_type, provider_id, provider_name
    FROM stale JOIN @flatten_watch_offers USING (media_type, id)
)
SELECT *, 'stored' AS origin
FROM watch_offers
ANTI JOIN (FROM stale SEMI JOIN fresh USING (media_type, year)) USING (media_type, year, id)
UNION ALL BY NAME
SELECT *, DATE '2026-03-15' AS updated_date, 'new' AS origin FROM fresh

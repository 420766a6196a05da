WITH
stored AS (
    FROM watch_offers SEMI JOIN @latest_offer_responses USING (media_type, id)
    QUALIFY year = max(year) OVER (PARTITION BY media_type, id)
),
old_offers AS (
    SELECT media_type, id, provider_type, provider_id
    FROM stored
    WHERE provider_type IN ('flatrate', 'rent', 'buy') AND provider_name != ''
),
new_offers AS (SELECT media_type, id, provider_type, provider_id FROM @flatten_watch_offers)
SELECT *
FROM (
    SELECT *, 'added' AS change FROM (FROM new_offers EXCEPT FROM old_offers)
    UNION ALL
    SELECT *, 'removed' FROM (FROM old_offers EXCEPT FROM new_offers)
)
WHERE provider_id IS NOT NULL

WITH winners AS (FROM @latest_offer_responses)
SELECT
    media_type, id, provider_type, provider_id, provider_name,
    fetched_at::DATE AS updated_date, response_id
FROM @flatten_watch_offers JOIN winners USING (media_type, id)
UNION ALL
SELECT media_type, id, provider_type, provider_id, provider_name, updated_date, NULL
FROM watch_offers ANTI JOIN winners USING (media_type, id)

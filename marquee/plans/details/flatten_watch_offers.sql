WITH sections AS (
    SELECT media_type, id, doc -> '$.results.BR' AS region,
        unnest(['flatrate', 'rent', 'buy']) AS provider_type
    FROM @latest_offer_responses
)
SELECT
    media_type, id, provider_type,
    (entry ->> 'provider_id')::BIGINT AS provider_id,
    entry ->> 'provider_name' AS provider_name
FROM sections, unnest((region -> provider_type) -> '$[*]') AS entries(entry)
WHERE provider_name != ''

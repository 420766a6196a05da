WITH
directory AS (
    SELECT
        provider_name, canonical_name,
        coalesce(display_priority_br, 999) AS priority,
        coalesce('https://img.example/w45' || logo_path, '') AS logo
    FROM @ingest_provider_refs
    QUALIFY row_number() OVER (
        PARTITION BY provider_id ORDER BY priority, media_type, provider_name, logo_path NULLS LAST
    ) = 1
),
current_offers AS (
    SELECT media_type, id, provider_name, provider_type = 'flatrate' AS streams
    FROM watch_offers
    WHERE provider_type IN ('flatrate', 'rent', 'buy')
    QUALIFY year = max(year) OVER (PARTITION BY media_type, id, streams)
),
lists AS (
    SELECT
        media_type, id, streams,
        string_agg(canonical_name, ', ' ORDER BY best, canonical_name, logo) AS providers,
        string_agg(logo, ', ' ORDER BY best, canonical_name, logo) AS logos
    FROM (
        SELECT media_type, id, streams, canonical_name, logo, min(priority) AS best
        FROM current_offers JOIN directory USING (provider_name)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    media_type, id,
    any_value(providers) FILTER (streams) AS streaming_providers,
    any_value(logos) FILTER (streams) AS streaming_provider_logos,
    any_value(providers) FILTER (NOT streams) AS rent_buy_providers,
    any_value(logos) FILTER (NOT streams) AS rent_buy_provider_logos
FROM @current_listing_rows
LEFT JOIN lists USING (media_type, id)
GROUP BY media_type, id

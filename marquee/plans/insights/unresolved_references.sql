WITH
directory AS (
    SELECT provider_id, provider_name AS listed_as
    FROM @ingest_provider_refs
    QUALIFY row_number() OVER (
        PARTITION BY provider_id
        ORDER BY coalesce(display_priority_br, 999), media_type, provider_name
    ) = 1
),
titles AS (
    SELECT media_type, id, genre_ids, original_language, spoken_languages_iso,
        production_countries_iso, coalesce(details.origin_country, listing.origin_country) AS origin
    FROM @current_listing_rows listing
    LEFT JOIN @current_details_rows details USING (media_type, id)
),
counted_offers AS (
    FROM watch_offers
    WHERE provider_type IN ('flatrate', 'rent', 'buy')
    QUALIFY year = max(year) OVER (PARTITION BY media_type, id, provider_type = 'flatrate')
),
used (kind, value, media_type, id, listed_as) AS (
    SELECT 'provider', provider_name, media_type, id, listed_as
    FROM counted_offers JOIN titles USING (media_type, id) LEFT JOIN directory USING (provider_id)
    UNION ALL SELECT 'genre', unnest(genre_ids)::VARCHAR, media_type, id, NULL FROM titles
    UNION ALL SELECT 'language', original_language, media_type, id, NULL FROM titles
    UNION ALL SELECT 'language', unnest(spoken_languages_iso), media_type, id, NULL FROM titles
    UNION ALL SELECT 'country', origin[1], media_type, id, NULL FROM titles
    UNION ALL SELECT 'country', unnest(production_countries_iso), media_type, id, NULL FROM titles
),
known (kind, value) AS (
    SELECT 'provider', listed_as FROM directory
    UNION ALL SELECT 'genre', code FROM reference_names WHERE kind LIKE 'genre%' AND name NOT NULL
    UNION ALL SELECT kind, code FROM reference_names
)
SELECT kind, value, count(DISTINCT (media_type, id)) AS titles, min(listed_as) AS suggestion
FROM used ANTI JOIN known USING (kind, value)
WHERE value IS NOT NULL
GROUP BY ALL

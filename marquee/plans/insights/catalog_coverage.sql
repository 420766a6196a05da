SELECT
    media_type, listing.year,
    count(*) AS titles,
    count(details.year) AS with_details,
    count(*) FILTER (processed_date >= DATE '2026-03-01') AS fresh_details,
    count(*) FILTER (details.year != listing.year) AS other_year_details,
    count(*) FILTER ('pt' IN (overview_detected_language, overview_detected_language_pt))
        AS portuguese_overview,
    count(provider_type) AS with_subscription
FROM @current_listing_rows listing
LEFT JOIN @current_details_rows details USING (media_type, id)
LEFT JOIN (
    SELECT DISTINCT media_type, id, provider_type FROM watch_offers WHERE provider_type = 'flatrate'
) USING (media_type, id)
GROUP BY ALL

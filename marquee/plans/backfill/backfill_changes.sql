WITH
due AS (SELECT media_type, id FROM @resolve_changed_ids WHERE year_count > 0),
ranked_details AS (FROM @ranked_merged_details),
stale AS (SELECT media_type, year, id FROM ranked_details WHERE origin = 'new'),
affected AS (SELECT (media_type, year) FROM stale),
ranked_offers AS (FROM @ranked_merged_offers),
outcomes AS (
    SELECT media_type, id, if(year IS NULL, 'missing', 'refreshed') AS outcome
    FROM due LEFT JOIN stale USING (media_type, id)
)
SELECT
    media_type, id, coalesce(outcome, 'unreported') AS outcome, year, title, overview, tagline,
    keywords_pt, title_status, runtime_minutes, number_of_seasons, director, certification,
    production_countries, recommended_titles, streaming_providers, rent_buy_providers
FROM (
    WITH
    title_details AS (FROM ranked_details WHERE kept OR (media_type, year) NOT IN (FROM affected)),
    watch_offers AS (FROM ranked_offers WHERE kept OR (media_type, year) NOT IN (FROM affected))
    FROM @unified_catalog
)
LEFT JOIN outcomes USING (media_type, id)

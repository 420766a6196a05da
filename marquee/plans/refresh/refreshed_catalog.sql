-- The catalogue after the year in the relation refreshed has been relisted, enriched and repaired.
WITH
relisted AS (SELECT *, 0 AS page FROM @ingest_discover SEMI JOIN refreshed USING (year)),
new_listing AS (FROM @relisted_titles),
listed_in_year AS (FROM new_listing SEMI JOIN refreshed USING (year)),
due AS (WITH discover_titles AS (FROM listed_in_year) FROM @details_delta_ids),
stale AS (WITH discover_titles AS (FROM listed_in_year) FROM @stale_offer_ids),
ranked_listing AS (WITH discover_titles AS (FROM new_listing) FROM @ranked_listing_copies),
ranked_details AS (FROM @ranked_merged_details),
ranked_offers AS (FROM @ranked_merged_offers)
FROM (
    WITH
    discover_titles AS (FROM ranked_listing WHERE kept OR year NOT IN (FROM refreshed)),
    title_details AS (FROM ranked_details WHERE kept OR year NOT IN (FROM refreshed)),
    watch_offers AS (FROM ranked_offers WHERE kept OR year NOT IN (FROM refreshed))
    FROM @unified_catalog
)

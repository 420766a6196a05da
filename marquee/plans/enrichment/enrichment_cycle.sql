WITH
due AS (FROM @details_delta_ids),
stale AS (FROM @stale_offer_ids),
all_rows AS (
    SELECT 'discover_titles' AS table_name, media_type, year, id, kept, NULL::DATE AS written_on
    FROM @ranked_listing_copies
    UNION ALL
    SELECT 'title_details', media_type, year, id, kept, processed_date FROM @ranked_merged_details
    UNION ALL
    SELECT 'watch_offers', media_type, year, id, kept, updated_date FROM @ranked_merged_offers
)
SELECT
    table_name, media_type, year,
    count(*) AS row_count,
    count(DISTINCT id) AS title_count,
    count(*) FILTER (written_on = DATE '2026-03-15') AS refreshed_rows
FROM all_rows
WHERE kept OR year != '2026'
GROUP BY ALL

WITH
detail_winners AS (
    SELECT media_type, id, response_id FROM @stream_details_upsert WHERE response_id IS NOT NULL
),
winning_responses AS (FROM detail_responses SEMI JOIN detail_winners USING (response_id)),
streamed_details AS (
    FROM (WITH detail_responses AS (FROM winning_responses) FROM @fetched_details_rows)
    UNION ALL BY NAME
    FROM title_details ANTI JOIN detail_winners USING (media_type, id)
),
offer_winners AS (SELECT media_type, id, response_id FROM @latest_offer_responses),
streamed_offers AS (
    SELECT *, '0000' AS year FROM @flatten_watch_offers
    UNION ALL BY NAME
    FROM watch_offers ANTI JOIN offer_winners USING (media_type, id)
)
SELECT
    media_type, id, year, title, overview, tagline, keywords_pt, title_status, runtime_minutes,
    number_of_seasons, director, certification, production_countries, recommended_titles,
    streaming_providers, rent_buy_providers,
    detail_winners.response_id AS detail_response_id, offer_winners.response_id AS offer_response_id
FROM (
    WITH title_details AS (FROM streamed_details), watch_offers AS (FROM streamed_offers)
    FROM @unified_catalog
)
LEFT JOIN detail_winners USING (media_type, id)
LEFT JOIN offer_winners USING (media_type, id)

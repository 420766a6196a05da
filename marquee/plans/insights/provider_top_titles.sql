WITH streaming AS (
    SELECT DISTINCT media_type, id, provider_id
    FROM watch_offers
    WHERE provider_type = 'flatrate'
    QUALIFY year = max(year) OVER (PARTITION BY media_type, id)
)
SELECT
    provider_id,
    (row_number() OVER (provider ORDER BY popularity DESC NULLS LAST, media_type, id))::INT AS rank,
    media_type, id, title, popularity,
    count(*) OVER provider AS provider_titles
FROM streaming JOIN @current_listing_rows USING (media_type, id)
WHERE provider_id IS NOT NULL AND vote_average >= 6
WINDOW provider AS (PARTITION BY provider_id)
QUALIFY rank <= 15

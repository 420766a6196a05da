WITH
units AS (
    SELECT media_type, unnest(range(2016, 2027))::VARCHAR AS year
    FROM (SELECT unnest(['movie', 'tv']) AS media_type)
),
loaded AS (FROM units LEFT JOIN @fetched_listing_counts USING (media_type, year)),
relisted AS (FROM @listing_records),
enriched AS (
    SELECT media_type, year, count(DISTINCT id) AS titles
    FROM @relisted_titles
    SEMI JOIN (FROM @latest_detail_responses WHERE year IS NOT NULL) USING (media_type, id)
    GROUP BY ALL
)
SELECT
    'discover' AS stage, media_type, year,
    if(titles IS NULL, 'failed', 'done') AS outcome,
    coalesce(titles, 0) AS titles
FROM loaded
UNION ALL
SELECT
    'enrichment', media_type, year,
    if(blocked, 'blocked', 'done'),
    if(blocked, 0, coalesce(titles, 0))
FROM (SELECT *, EXISTS (FROM loaded WHERE titles IS NULL) AS blocked FROM units)
LEFT JOIN enriched USING (media_type, year)

WITH
next_years AS (
    SELECT
        media_type,
        coalesce((body ->> media_type)::INT, 1999) + 1 AS following,
        if(following > 2023, 2000, following)::VARCHAR AS year
    FROM (SELECT unnest(['movie', 'tv']) AS media_type)
    LEFT JOIN job_files ON path = 'state/rotation.json'
),
stale AS (FROM @stale_offer_ids SEMI JOIN next_years USING (media_type, year))
SELECT
    media_type, id, listed.year, fetched.year AS details_year, count(offers.kept) AS offer_rows
FROM (
    SELECT DISTINCT media_type, year, id
    FROM discover_titles SEMI JOIN next_years USING (media_type, year)
    WHERE id IS NOT NULL
) listed
LEFT JOIN (FROM @ranked_merged_offers WHERE kept) offers USING (media_type, year, id)
LEFT JOIN @latest_detail_responses fetched USING (media_type, id)
GROUP BY ALL

SELECT
    media_type, year,
    count(doc) AS saved_pages,
    count(*) - count(doc) AS failed_pages,
    coalesce(sum(json_array_length(doc, '$.results')), 0)::BIGINT AS records,
    if(count(doc) = 0, 'failed', 'landed') AS outcome
FROM (
    SELECT DISTINCT media_type, year, page
    FROM listing_pages
    WHERE feed = 'discover' AND year IS NOT NULL
)
LEFT JOIN @latest_listing_pages USING (media_type, year, page)
GROUP BY media_type, year

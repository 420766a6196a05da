-- The latest good response for each page of the listing.
SELECT *
FROM @good_listing_pages
WHERE feed = 'discover' AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY media_type, year, page ORDER BY fetched_at DESC, page_id DESC
) = 1

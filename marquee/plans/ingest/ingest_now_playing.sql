WITH pages AS (
    FROM @good_listing_pages
    WHERE feed = 'now_playing' AND media_type = 'movie'
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT
    item::BIGINT AS id,
    doc ->> '$.dates.minimum' AS theater_start_date,
    doc ->> '$.dates.maximum' AS theater_end_date
FROM pages, unnest(doc ->> '$.results[*].id') AS results(item)
WHERE item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page) = 1

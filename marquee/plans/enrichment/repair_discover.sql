SELECT row_id, media_type, year, id, title, popularity, removed
FROM @ranked_listing_copies
WHERE kept

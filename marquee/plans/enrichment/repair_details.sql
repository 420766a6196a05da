SELECT row_id, media_type, year, id, processed_date, status, removed
FROM @ranked_details_copies
WHERE kept

SELECT
    media_type, id, row_id, year, title, original_title, air_date, original_language, adult,
    genre_ids, popularity, vote_count, copies
FROM @current_listing_rows

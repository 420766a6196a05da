WITH relisted AS (FROM @listing_records)
SELECT media_type, year, id, title, popularity, vote_count, origin FROM @relisted_titles

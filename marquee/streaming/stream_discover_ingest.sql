SELECT media_type, year, id, page, title, popularity, vote_count FROM @listing_records

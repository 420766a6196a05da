SELECT * EXCLUDE (row_id) FROM @translated_names

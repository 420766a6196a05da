SELECT *
FROM (
    SELECT media_type, id, year, original_title, air_date, original_language, genre_ids, popularity,
        vote_count, adult
    FROM @current_listing_rows
)
JOIN @title_display_texts USING (media_type, id)
JOIN @title_genre_names USING (media_type, id)
JOIN @title_localized_names USING (media_type, id)
JOIN @title_provider_lists USING (media_type, id)
JOIN @title_related_names USING (media_type, id)
JOIN @title_theater_status USING (media_type, id)
LEFT JOIN (SELECT * EXCLUDE (row_id, processed_date) FROM @latest_details) USING (media_type, id)
LEFT JOIN (
    SELECT media_type, id, keywords_pt, certification, trailer_url, imdb_id, production_companies,
        actor_names, director, screenplay, music_composer, producer, cinematographer, editor,
        alternative_titles, budget, revenue, created_by, networks, in_production, last_air_date,
        COLUMNS('^(number_of|next_episode|season)_')
    FROM @current_details_rows
) USING (media_type, id)

-- The whole details row of each title whose latest good response has a date.
WITH
translations AS (
    PIVOT (FROM @resolve_new_translations)
    ON field IN ('overview', 'tagline', 'keywords')
    USING
        first(text_pt) AS pt,
        first(source_language) AS detected_language_en,
        first(target_language) AS detected_language_pt,
        first(attempts) AS translation_attempts
    GROUP BY media_type, id
),
own_fields AS (
    SELECT 'movie' AS media_type, * FROM @flatten_film_details
    UNION ALL BY NAME
    SELECT * EXCLUDE (season_count)
    FROM @flatten_series_details
    JOIN @extract_seasons USING (id)
    JOIN (
        SELECT
            media_type, id,
            doc ->> 'poster_path' AS poster_path_en,
            doc ->> 'backdrop_path' AS backdrop_path_en,
            doc ->> '$.external_ids.imdb_id' AS imdb_id
        FROM @latest_detail_responses
        WHERE media_type = 'tv'
    ) USING (id)
)
SELECT *, DATE '2026-03-15' AS processed_date
FROM own_fields
JOIN @extract_credits USING (media_type, id)
JOIN @extract_name_lists USING (media_type, id)
JOIN @extract_related_titles USING (media_type, id)
JOIN (SELECT * EXCLUDE (overview_pt, tagline_pt) FROM @extract_regional_picks)
    USING (media_type, id)
JOIN translations USING (media_type, id)
WHERE year IS NOT NULL

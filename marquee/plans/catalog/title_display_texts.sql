SELECT
    media_type, id,
    if(trim(title, ' ') != '', trim(title, ' '), original_title) AS title,
    if(
        overview_detected_language = 'pt' AND trim(overview, ' ') != '',
        trim(overview, ' '),
        coalesce(overview_pt, overview_en)
    ) AS overview,
    'https://img.example/w342'
        || if(trim(poster_path, ' ') != '', trim(poster_path, ' '), poster_path_en) AS poster_url,
    'https://img.example/w780'
        || if(trim(backdrop_path, ' ') != '', trim(backdrop_path, ' '), backdrop_path_en)
        AS backdrop_url,
    round(vote_average::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS vote_average
FROM @current_listing_rows
LEFT JOIN @current_details_rows USING (media_type, id)

WITH
titles AS (FROM @current_listing_rows),
genres AS (
    SELECT DISTINCT code, name FROM reference_names WHERE kind IN ('genre_movie', 'genre_tv')
),
named AS (
    SELECT media_type, id, coalesce(string_agg(name, ', ' ORDER BY place, name), '') AS genre_names
    FROM (
        SELECT media_type, id, unnest(genre_ids)::VARCHAR AS code,
            generate_subscripts(genre_ids, 1) AS place
        FROM titles
    )
    LEFT JOIN genres USING (code)
    GROUP BY media_type, id
)
SELECT media_type, id, genre_names FROM titles LEFT JOIN named USING (media_type, id)

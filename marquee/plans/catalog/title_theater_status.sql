WITH showing AS (
    SELECT 'movie' AS media_type, true AS listed, *
    FROM now_playing
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY theater_end_date DESC NULLS LAST, theater_start_date DESC NULLS LAST
    ) = 1
)
SELECT media_type, id, coalesce(listed, false) AS in_theaters, theater_start_date, theater_end_date
FROM @current_listing_rows
LEFT JOIN showing USING (media_type, id)

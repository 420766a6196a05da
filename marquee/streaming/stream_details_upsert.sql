WITH winners AS (
    SELECT
        media_type, id, year, fetched_at::DATE AS processed_date,
        doc ->> 'status' AS status, doc ->> 'overview' AS overview_en, response_id
    FROM @good_detail_responses
    WHERE year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY media_type, id ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
FROM winners
UNION ALL
SELECT media_type, id, year, processed_date, status, overview_en, NULL
FROM @current_details_rows ANTI JOIN winners USING (media_type, id)

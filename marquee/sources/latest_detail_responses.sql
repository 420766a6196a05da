-- Each title's latest good detail response.
SELECT * EXCLUDE (status)
FROM @good_detail_responses
QUALIFY row_number() OVER (
    PARTITION BY media_type, id ORDER BY fetched_at DESC, response_id DESC
) = 1

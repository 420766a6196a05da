-- Each title's latest good offer response.
SELECT *
FROM (SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc FROM offer_responses)
WHERE status = 200 AND json_type(doc) = 'OBJECT'
QUALIFY row_number() OVER (
    PARTITION BY media_type, id ORDER BY fetched_at DESC, response_id DESC
) = 1

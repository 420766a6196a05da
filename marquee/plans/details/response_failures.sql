WITH failed AS (
    SELECT DISTINCT 'details' AS source, *
    FROM detail_responses ANTI JOIN @latest_detail_responses USING (media_type, id)
    UNION ALL
    SELECT DISTINCT 'offers', *
    FROM offer_responses ANTI JOIN @latest_offer_responses USING (media_type, id)
)
SELECT
    source, media_type, id,
    count(*) OVER title AS attempts,
    fetched_at AS last_fetched_at,
    status AS last_status,
    CASE
        WHEN status != 200 THEN 'http_error'
        WHEN regexp_matches(body, '[^\s\v\x85\pZ]') THEN 'bad_json'
        ELSE 'empty_body'
    END AS reason
FROM failed
WINDOW title AS (PARTITION BY source, media_type, id)
QUALIFY row_number() OVER (title ORDER BY fetched_at DESC, response_id DESC) = 1

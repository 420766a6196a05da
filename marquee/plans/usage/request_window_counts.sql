WITH requests AS (
    SELECT DISTINCT
        request_id, client_ip, kind, epoch_us(ts) AS micros,
        if(kind IN ('search', 'transcribe'), 3600, 60)::BIGINT * 1000000 AS span,
        CASE kind WHEN 'search' THEN 15 WHEN 'transcribe' THEN 30 WHEN 'login_failed' THEN 3 ELSE 1
        END AS allowed
    FROM app_requests
)
SELECT
    request_id, client_ip, kind,
    count(*) OVER open_window
        - row_number() OVER (PARTITION BY client_ip, kind, micros ORDER BY request_id DESC)
        AS recent,
    recent >= allowed AS at_limit,
    if(recent = 0, 0, ceil((min(micros) OVER open_window + span - micros) / 1000000))::INT
        AS expires_in
FROM requests
WINDOW open_window AS (
    PARTITION BY client_ip, kind ORDER BY micros RANGE BETWEEN span - 1 PRECEDING AND CURRENT ROW
)

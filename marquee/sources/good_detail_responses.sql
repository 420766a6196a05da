-- Detail responses with status 200 and a JSON object as their body, and the year of their date.
SELECT
    *, nullif(left(doc ->> if(media_type = 'tv', 'first_air_date', 'release_date'), 4), '') AS year
FROM (SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc FROM detail_responses)
WHERE status = 200 AND json_type(doc) = 'OBJECT'

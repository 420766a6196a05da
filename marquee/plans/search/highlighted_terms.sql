WITH
searches AS (SELECT DISTINCT request_id, where_clause FROM app_requests WHERE kind = 'search'),
mentions AS (
    SELECT
        request_id, sought, place,
        lower(regexp_replace(trim(value, '%'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS term
    FROM
        (SELECT *, unnest(['genre_names', 'streaming_providers']) AS sought FROM searches),
        unnest(regexp_extract_all(
            where_clause,
            replace('(?i)lower \( ' || sought || ' \) like ''([^'']*)''', ' ', '[\s\v\x85\pZ]*'),
            1
        )) WITH ORDINALITY AS found(value, place)
),
terms AS (
    SELECT request_id, sought, term, min(place) AS place FROM mentions WHERE term != '' GROUP BY ALL
)
SELECT
    request_id,
    coalesce(list(term ORDER BY place) FILTER (sought = 'genre_names'), []) AS genre_terms,
    coalesce(list(term ORDER BY place) FILTER (sought != 'genre_names'), []) AS provider_terms
FROM searches LEFT JOIN terms USING (request_id)
GROUP BY request_id

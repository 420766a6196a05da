WITH
responses AS (FROM @latest_detail_responses),
billed AS (
    SELECT
        media_type, id, actor ->> 'name' AS name,
        row_number() OVER (
            PARTITION BY media_type, id ORDER BY coalesce((actor ->> 'order')::INT, 999), place
        ) AS billing
    FROM responses, unnest(doc -> '$.credits.cast[*]') WITH ORDINALITY AS actors(actor, place)
),
crew AS (
    SELECT
        media_type, id, place, member ->> 'name' AS name,
        CASE member ->> 'job'
            WHEN 'Writer' THEN 'Screenplay'
            WHEN 'Executive Producer' THEN 'Producer'
            ELSE member ->> 'job'
        END AS job
    FROM responses, unnest(doc -> '$.credits.crew[*]') WITH ORDINALITY AS members(member, place)
    WHERE name != ''
    QUALIFY job NOT IN ('Screenplay', 'Producer')
        OR place = min(place) OVER (PARTITION BY media_type, id, job, name)
),
credited AS (
    SELECT media_type, id, place, name, job
    FROM crew
    QUALIFY job != 'Producer'
        OR row_number() OVER (PARTITION BY media_type, id, job ORDER BY place) <= 3
)
SELECT * FROM (SELECT media_type, id FROM responses)
LEFT JOIN (
    SELECT media_type, id, string_agg(name, ', ' ORDER BY billing) AS actor_names
    FROM billed
    WHERE billing <= 5 AND name != ''
    GROUP BY ALL
) USING (media_type, id)
LEFT JOIN (
    SELECT
        media_type, id,
        string_agg(name, ', ' ORDER BY place) FILTER (job = 'Director') AS director,
        string_agg(name, ', ' ORDER BY place) FILTER (job = 'Screenplay') AS screenplay,
        string_agg(name, ', ' ORDER BY place) FILTER (job = 'Original Music Composer')
            AS music_composer,
        string_agg(name, ', ' ORDER BY place) FILTER (job = 'Producer') AS producer,
        string_agg(name, ', ' ORDER BY place) FILTER (job = 'Director of Photography')
            AS cinematographer,
        string_agg(name, ', ' ORDER BY place) FILTER (job = 'Editor') AS editor
    FROM credited
    GROUP BY ALL
) USING (media_type, id)

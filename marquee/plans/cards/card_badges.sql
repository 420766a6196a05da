WITH
lists AS (
    SELECT
        media_type, id,
        unnest([1, 2, 3]) AS list_order,
        unnest(['genre', 'provider', 'provider']) AS badge_type,
        string_split(unnest([genre_names, streaming_providers, rent_buy_providers]), ',') AS names,
        string_split(unnest([NULL, streaming_provider_logos, rent_buy_provider_logos]), ',')
            AS logos,
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$' AS padding
    FROM @title_genre_names JOIN @title_provider_lists USING (media_type, id)
),
items AS (
    SELECT
        media_type, id, badge_type, list_order, place,
        regexp_replace(item, padding, '', 'g') AS name,
        coalesce(regexp_replace(
            logos[row_number() OVER (PARTITION BY media_type, id, list_order ORDER BY place)],
            padding, '', 'g'
        ), '') AS logo_url,
        regexp_matches(lower(name), if(badge_type = 'genre', 'terror|comédia', 'play|\+'))
            AS highlighted
    FROM lists, unnest(names) WITH ORDINALITY AS split(item, place)
    WHERE name != ''
),
distinct_items AS (
    FROM items
    QUALIFY badge_type = 'genre' OR row_number() OVER (
        PARTITION BY media_type, id, badge_type, lower(name) ORDER BY list_order, place
    ) = 1
)
SELECT
    media_type, id, badge_type, name, logo_url, highlighted,
    (row_number() OVER (
        PARTITION BY media_type, id, badge_type ORDER BY highlighted DESC, list_order, place
    ))::INT AS position
FROM distinct_items
QUALIFY position <= 6

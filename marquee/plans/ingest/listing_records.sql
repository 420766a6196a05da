-- Each year's titles at their first place in the latest pages.
SELECT
    media_type, year, (item ->> 'id')::BIGINT AS id, page,
    item ->> if(media_type = 'tv', 'name', 'title') AS title,
    item ->> if(media_type = 'tv', 'original_name', 'original_title') AS original_title,
    item ->> 'overview' AS overview,
    item ->> if(media_type = 'tv', 'first_air_date', 'release_date') AS air_date,
    item ->> 'original_language' AS original_language,
    (item ->> 'adult')::BOOLEAN AS adult,
    (item -> 'genre_ids')::INT[] AS genre_ids,
    (item -> 'origin_country')::VARCHAR[] AS origin_country,
    (item ->> 'popularity')::DOUBLE AS popularity,
    (item ->> 'vote_average')::DOUBLE AS vote_average,
    (item ->> 'vote_count')::INT AS vote_count,
    item ->> 'poster_path' AS poster_path,
    item ->> 'backdrop_path' AS backdrop_path
FROM @latest_listing_pages, unnest(doc -> '$.results[*]') WITH ORDINALITY AS results(item, place)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY media_type, year, id ORDER BY page, place) = 1

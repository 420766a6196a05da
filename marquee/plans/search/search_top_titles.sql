SELECT
    (row_number() OVER (ORDER BY popularity DESC NULLS LAST, media_type, id))::INT AS rank,
    media_type, id, title, year, genre_names, vote_average, popularity, streaming_providers
FROM @unified_catalog
WHERE media_type = 'movie' AND lower(genre_names) LIKE '%terror%'
    AND year BETWEEN '2010' AND '2019' AND vote_average >= 6.0
QUALIFY rank <= 30

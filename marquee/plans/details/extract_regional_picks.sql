WITH picks AS (
    SELECT
        media_type, id,
        flatten([
            entry ->> '$.release_dates[*].certification'
            FOR entry IN json_extract(doc, '$.release_dates.results[*]')
            IF (entry ->> 'iso_3166_1') = 'BR'
        ]) AS film_ratings,
        [
            entry ->> 'rating'
            FOR entry IN json_extract(doc, '$.content_ratings.results[*]')
            IF (entry ->> 'iso_3166_1') = 'BR'
        ] AS series_ratings,
        [
            video FOR video IN json_extract(doc, '$.videos.results[*]')
            IF (video ->> 'type') = 'Trailer' AND (video ->> 'site') = 'YouTube'
        ] AS trailers,
        [video FOR video IN trailers IF (video ->> 'official') = 'true'] AS official_trailers,
        [
            entry FOR entry IN json_extract(doc, '$.translations.translations[*]')
            IF (entry ->> 'iso_639_1') = 'pt' AND (entry ->> 'iso_3166_1') = 'BR'
        ] AS brazilian,
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$' AS padding
    FROM @latest_detail_responses
)
SELECT
    media_type, id,
    if(
        media_type = 'tv',
        nullif(series_ratings[1], ''),
        list_filter(film_ratings, lambda rating: rating != '')[1]
    ) AS certification,
    'https://video.example/watch?v=' || (coalesce(official_trailers[1], trailers[1]) ->> 'key')
        AS trailer_url,
    nullif(regexp_replace(brazilian[1] ->> '$.data.overview', padding, '', 'g'), '') AS overview_pt,
    nullif(regexp_replace(brazilian[1] ->> '$.data.tagline', padding, '', 'g'), '') AS tagline_pt
FROM picks

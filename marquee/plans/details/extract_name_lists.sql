WITH lists AS (
    SELECT
        media_type, id,
        doc ->> '$.production_companies[*].name' AS production_companies,
        doc ->> '$.production_countries[*].name' AS production_countries,
        doc ->> '$.production_countries[*].iso_3166_1' AS production_countries_iso,
        [
            coalesce(nullif(entry ->> 'name', ''), entry ->> 'english_name')
            FOR entry IN json_extract(doc, '$.spoken_languages[*]')
        ] AS spoken_languages,
        doc ->> '$.spoken_languages[*].iso_639_1' AS spoken_languages_iso,
        if(
            json_array_length(doc, '$.keywords.keywords') > 0,
            doc ->> '$.keywords.keywords[*].name',
            doc ->> '$.keywords.results[*].name'
        ) AS keywords,
        if(
            media_type = 'tv',
            doc ->> '$.alternative_titles.results[*].title',
            doc ->> '$.alternative_titles.titles[*].title'
        ) AS alternative_titles
    FROM @latest_detail_responses
),
filled AS (
    SELECT media_type, id, list_filter(COLUMNS(* EXCLUDE (media_type, id)), lambda item: item != '')
    FROM lists
)
SELECT
    media_type, id,
    nullif(COLUMNS('_iso$'), []),
    list_aggr(COLUMNS('(companies|countries|languages|keywords|titles)$'), 'string_agg', ', ')
FROM filled

WITH
first_ten AS (
    SELECT
        media_type, id,
        if(media_type = 'tv', 'name', 'title') AS label,
        (doc -> '$.recommendations.results[*]')[:10] AS recommended,
        (doc -> '$.similar.results[*]')[:10] AS alike
    FROM @latest_detail_responses
),
lists AS (
    SELECT
        media_type, id,
        [entry ->> 'id' FOR entry IN recommended] AS recommended_ids,
        [entry ->> label FOR entry IN recommended] AS recommended_titles,
        [entry ->> 'id' FOR entry IN alike] AS similar_ids,
        [entry ->> label FOR entry IN alike] AS similar_titles
    FROM first_ten
)
SELECT
    media_type, id,
    list_aggr(list_filter(COLUMNS('_(ids|titles)$'), lambda item: item != ''), 'string_agg', ', ')
FROM lists

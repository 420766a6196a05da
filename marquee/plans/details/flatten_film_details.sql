WITH collections AS (
    SELECT code, regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name
    FROM reference_names
    WHERE kind = 'collection'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY code)
)
SELECT
    id, year,
    doc ->> 'overview' AS overview_en,
    nullif(doc ->> 'tagline', '') AS tagline,
    doc ->> 'status' AS status,
    doc ->> 'poster_path' AS poster_path_en,
    doc ->> 'backdrop_path' AS backdrop_path_en,
    doc ->> '$.external_ids.imdb_id' AS imdb_id,
    (doc ->> 'runtime')::INT AS runtime,
    nullif((doc ->> 'budget')::BIGINT, 0) AS budget,
    nullif((doc ->> 'revenue')::BIGINT, 0) AS revenue,
    (doc -> 'origin_country')::VARCHAR[] AS origin_country,
    (doc ->> '$.belongs_to_collection.id')::BIGINT AS collection_id,
    doc ->> '$.belongs_to_collection.name' AS collection_name,
    nullif(name, '') AS collection_name_pt
FROM @latest_detail_responses
LEFT JOIN collections ON code = (doc ->> '$.belongs_to_collection.id')
WHERE media_type = 'movie'

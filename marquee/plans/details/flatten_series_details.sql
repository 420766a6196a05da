SELECT
    id, year,
    doc ->> 'overview' AS overview_en,
    nullif(doc ->> 'tagline', '') AS tagline,
    doc ->> 'status' AS status,
    (doc ->> 'number_of_seasons')::INT AS number_of_seasons,
    (doc ->> 'number_of_episodes')::INT AS number_of_episodes,
    coalesce((doc -> 'episode_run_time')::INT[], []) AS episode_run_time,
    list_aggr([n FOR n IN doc ->> '$.created_by[*].name' IF n != ''], 'string_agg', ', ')
        AS created_by,
    list_aggr([n FOR n IN doc ->> '$.networks[*].name' IF n != ''], 'string_agg', ', ') AS networks,
    (doc ->> 'in_production')::BOOLEAN AS in_production,
    doc ->> 'last_air_date' AS last_air_date,
    doc ->> 'type' AS tv_type,
    doc ->> '$.next_episode_to_air.air_date' AS next_episode_air_date,
    (doc ->> '$.next_episode_to_air.episode_number')::INT AS next_episode_number,
    (doc ->> '$.next_episode_to_air.season_number')::INT AS next_episode_season_number,
    doc ->> '$.next_episode_to_air.name' AS next_episode_name
FROM @latest_detail_responses
WHERE media_type = 'tv'

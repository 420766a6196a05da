SELECT
    media_type, id, title,
    if(media_type = 'tv', 'Série', 'Filme') AS type_label,
    year::INT AS year,
    coalesce(list_filter(
        [
            regexp_replace(genre, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            FOR genre IN string_split(genre_names, ',')
        ],
        lambda genre: genre != ''
    ), []) AS genres,
    coalesce(overview, '') AS overview,
    vote_average AS rating,
    CASE
        WHEN media_type = 'tv' THEN list_aggr([
            if(number_of_seasons > 0, number_of_seasons || ' temp', NULL),
            if(number_of_episodes > 0, number_of_episodes || ' ep', NULL),
            if(episode_runtime_minutes > 0, '~' || episode_runtime_minutes || ' min/ep', NULL)
        ], 'string_agg', ' · ')
        WHEN runtime_minutes BETWEEN 1 AND 59 THEN runtime_minutes || 'min'
        WHEN runtime_minutes > 59 THEN
            format('{}h {}min ({}min)',
                runtime_minutes // 60, runtime_minutes % 60, runtime_minutes)
    END AS duration,
    type_label || ' · ' || coalesce(release_date, '(' || catalog.year || ')') AS meta_line,
    release_date, upcoming_date, labels.theater_end_date, next_episode_date,
    in_theaters, next_episode_season_number, next_episode_number,
    nullif(screenplay, '') AS writers,
    nullif(music_composer, '') AS composer,
    nullif(keywords_pt, '') AS keywords,
    nullif(collection_name, '') AS collection,
    nullif(created_by, '') AS creators,
    nullif(COLUMNS('_(url|providers|logos|titles)$|^production_'), ''),
    nullif(COLUMNS([
        'tagline', 'actor_names', 'director', 'certification', 'producer', 'cinematographer',
        'editor', 'networks'
    ]), '')
FROM @unified_catalog catalog
JOIN @card_labels labels USING (media_type, id)

SELECT
    media_type, id, row_id, processed_date,
    runtime AS runtime_minutes,
    episode_run_time[1] AS episode_runtime_minutes,
    coalesce(tagline_pt, tagline) AS tagline,
    coalesce(collection_name_pt, collection_name) AS collection_name,
    CASE status
        WHEN 'Released' THEN 'Lançado'
        WHEN 'Post Production' THEN 'Pós-Produção'
        WHEN 'In Production' THEN 'Em Produção'
        WHEN 'Planned' THEN 'Planejado'
        WHEN 'Canceled' THEN 'Cancelado'
        WHEN 'Rumored' THEN 'Rumor'
        WHEN 'Returning Series' THEN 'Em Exibição'
        WHEN 'Ended' THEN 'Encerrada'
        WHEN 'Pilot' THEN 'Piloto'
        ELSE status
    END AS title_status,
    CASE tv_type
        WHEN 'Documentary' THEN 'Documentário'
        WHEN 'Miniseries' THEN 'Minissérie'
        WHEN 'News' THEN 'Notícias'
        WHEN 'Reality' THEN 'Reality Show'
        WHEN 'Scripted' THEN 'Roteirizada'
        WHEN 'Video' THEN 'Vídeo'
        ELSE tv_type
    END AS tv_type
FROM @current_details_rows

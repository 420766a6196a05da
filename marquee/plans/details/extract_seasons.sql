WITH lists AS (
    SELECT
        id,
        doc -> '$.seasons[*]' AS entries,
        [coalesce(entry ->> 'season_number', '') FOR entry IN entries] AS season_numbers,
        [coalesce(entry ->> 'air_date', '') FOR entry IN entries] AS season_air_dates,
        [coalesce(entry ->> 'episode_count', '') FOR entry IN entries] AS season_episode_counts,
        [coalesce(entry ->> 'name', '') FOR entry IN entries] AS season_names
    FROM @latest_detail_responses
    WHERE media_type = 'tv'
)
SELECT id, len(entries)::INT AS season_count, list_aggr(COLUMNS('^season_'), 'string_agg', ', ')
FROM lists

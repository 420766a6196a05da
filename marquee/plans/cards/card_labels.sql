WITH
catalog AS (FROM @unified_catalog),
dates AS (
    SELECT
        text,
        if(regexp_full_match(text, '\d{4}-\d\d-\d\d'), try_cast(text AS DATE), NULL) AS day,
        if(
            regexp_matches(text, '^\d{4}-(0[1-9]|1[0-2])(-|$)'),
            string_split('Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' ')[
                try_cast(text[6:7] AS INT)
            ] || ' de ' || text[:4],
            NULL
        ) AS by_month,
        CASE
            WHEN abs(day - DATE '2026-03-15') <= 90 THEN strftime(day, '%d/%m')
            WHEN day IS NOT NULL THEN by_month
        END AS adaptive
    FROM (
        SELECT DISTINCT unnest([air_date, theater_end_date, next_episode_air_date]) AS text
        FROM catalog
    )
)
SELECT
    media_type, id,
    aired.by_month AS release_date,
    if(aired.day > DATE '2026-03-15', aired.adaptive, NULL) AS upcoming_date,
    closing.adaptive AS theater_end_date,
    episode.adaptive AS next_episode_date,
    if(
        in_theaters,
        coalesce('Em cartaz até ' || closing.adaptive, 'Em cartaz'),
        coalesce(
            format('T{} E{} estreia em {}',
                next_episode_season_number, next_episode_number, episode.adaptive),
            'Em breve · ' || upcoming_date
        )
    ) AS availability
FROM catalog
LEFT JOIN dates aired ON aired.text = air_date
LEFT JOIN dates closing ON closing.text = catalog.theater_end_date
LEFT JOIN dates episode ON episode.text = next_episode_air_date

WITH
job AS (SELECT 'checkpoints/enrichment.json' AS path, ['movie', 'tv'] AS labels),
listed AS (SELECT DISTINCT media_type, year, id FROM discover_titles WHERE id IS NOT NULL),
stale AS (FROM @stale_offer_ids),
counted AS (
    SELECT media_type, year, 'requested' AS what FROM listed
    UNION ALL
    SELECT media_type, year, 'details'
    FROM listed
    SEMI JOIN (FROM @latest_detail_responses WHERE year IS NOT NULL) USING (media_type, id)
    UNION ALL
    SELECT media_type, year, 'stale' FROM stale
    UNION ALL
    SELECT media_type, year, 'offer' FROM stale JOIN @flatten_watch_offers USING (media_type, id)
)
SELECT
    label AS media_type, units.year, if(skipped, 'skipped', 'done') AS outcome,
    count(*) FILTER (what = 'requested') AS requested,
    count(*) FILTER (what = 'details') AS details_written,
    count(*) FILTER (what = 'stale') AS stale_titles,
    count(*) FILTER (what = 'offer') AS offers_written
FROM @backfill_units units
LEFT JOIN counted ON counted.media_type = label AND counted.year = units.year AND NOT skipped
GROUP BY ALL

WITH
due AS (SELECT media_type, id FROM @resolve_changed_ids WHERE year_count > 0),
details AS (FROM @ranked_merged_details),
stale AS (SELECT media_type, year, id FROM details WHERE origin = 'new'),
counts AS (
    SELECT media_type, id,
        count(*) FILTER (is_detail) AS detail_rows, count(*) FILTER (NOT is_detail) AS offer_rows
    FROM (
        SELECT media_type, year, id, kept, true AS is_detail FROM details
        UNION ALL
        SELECT media_type, year, id, kept, false FROM @ranked_merged_offers
    )
    WHERE kept OR (media_type, year) NOT IN (SELECT (media_type, year) FROM stale)
    GROUP BY ALL
)
SELECT
    media_type, id, if(year IS NULL, 'missing', 'refreshed') AS outcome, year,
    coalesce(detail_rows, 0) AS detail_rows,
    coalesce(offer_rows, 0) AS offer_rows
FROM due LEFT JOIN stale USING (media_type, id) LEFT JOIN counts USING (media_type, id)

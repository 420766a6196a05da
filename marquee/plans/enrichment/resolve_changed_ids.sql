SELECT
    media_type, id,
    coalesce(list(DISTINCT year ORDER BY year) FILTER (year IS NOT NULL), []) AS years,
    count(DISTINCT year)::INT AS year_count,
    ['discarded', 'matched', 'ambiguous'][least(year_count, 2) + 1] AS outcome
FROM @collect_changed_ids LEFT JOIN discover_titles USING (media_type, id)
GROUP BY media_type, id

SELECT
    media_type,
    change_date - dayofweek(change_date)::INT AS week_start,
    week_start + 6 AS week_end,
    count(DISTINCT id) AS changed,
    count(DISTINCT listing.id) AS matched,
    changed - matched AS discarded
FROM @reported_edits LEFT JOIN discover_titles listing USING (media_type, id)
GROUP BY media_type, week_start

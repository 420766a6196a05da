SELECT
    media_type, year, id,
    CASE
        WHEN count(offers.id) = 0 THEN 'missing'
        WHEN count(updated_date) < count(*) THEN 'undated'
        WHEN min(updated_date) < DATE '2026-03-01' THEN 'old'
    END AS reason
FROM discover_titles LEFT JOIN watch_offers offers USING (media_type, year, id)
WHERE id IS NOT NULL
GROUP BY media_type, year, id
HAVING reason IS NOT NULL

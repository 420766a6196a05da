SELECT media_type, listing.year, id, max(processed_date) AS last_processed
FROM discover_titles listing LEFT JOIN title_details USING (media_type, id)
WHERE id IS NOT NULL
GROUP BY ALL
HAVING last_processed IS NULL OR last_processed < DATE '2026-03-01'

-- Each media type and year that has a good page, with the number of titles that its pages list.
SELECT media_type, year, count(id) AS titles
FROM (SELECT DISTINCT media_type, year FROM @latest_listing_pages)
LEFT JOIN @listing_records USING (media_type, year)
GROUP BY ALL

-- Listing pages with status 200 and a JSON object as their body, which is doc.
SELECT *
FROM (SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc FROM listing_pages)
WHERE status = 200 AND json_type(doc) = 'OBJECT'

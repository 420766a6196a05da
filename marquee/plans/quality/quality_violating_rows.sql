SELECT row_id, rule, media_type, year, id
FROM (UNPIVOT (FROM @listing_faults) ON COLUMNS('"') INTO NAME rule VALUE broken)
WHERE broken

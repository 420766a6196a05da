-- The details table after the titles of the relation due have been upserted.
WITH batch AS (FROM @fetched_details_rows SEMI JOIN due USING (media_type, id))
SELECT *, 'stored' AS origin FROM title_details ANTI JOIN batch USING (media_type, year)
UNION ALL BY NAME
SELECT *, 'stored' AS origin
FROM (FROM title_details SEMI JOIN batch USING (media_type, year))
ANTI JOIN batch USING (media_type, id)
QUALIFY row_id = max(row_id) OVER (PARTITION BY media_type, year, id)
UNION ALL BY NAME
SELECT
    *,
    'new' AS origin,
    (SELECT coalesce(max(row_id), 0) FROM title_details) + row_number() OVER () AS row_id
FROM batch

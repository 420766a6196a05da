-- Each title's current listing row, whole, with the number of rows that the title has.
SELECT *, count(*) OVER (PARTITION BY media_type, id) AS copies
FROM discover_titles
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY media_type, id ORDER BY year DESC, popularity DESC NULLS LAST, row_id DESC
) = 1

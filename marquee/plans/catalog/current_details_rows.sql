-- Each title's details row that was processed last, whole.
SELECT *
FROM title_details
QUALIFY row_number() OVER (
    PARTITION BY media_type, id ORDER BY processed_date DESC NULLS LAST, row_id DESC
) = 1

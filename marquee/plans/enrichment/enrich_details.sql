WITH due AS (FROM @details_delta_ids)
SELECT media_type, year, id, origin, processed_date, status, runtime, number_of_seasons, overview_en
FROM @merged_details

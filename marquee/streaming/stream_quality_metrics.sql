SELECT
    media_type, year,
    count(*) AS row_count,
    count(*) FILTER (provider_id IS NULL OR provider_name IS NULL OR provider_type IS NULL)
        AS incomplete_rows,
    count(*) FILTER (provider_type NOT IN ('flatrate', 'rent', 'buy')) AS invalid_types,
    count(*) FILTER (NOT kept) AS surplus_rows,
    if(incomplete_rows + invalid_types + surplus_rows > 0, 'Failed', 'Passed') AS outcome
FROM @ranked_offer_copies
GROUP BY media_type, year

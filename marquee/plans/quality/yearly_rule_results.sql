-- The rule results of all three partitioned tables.
FROM @quality_discover UNION ALL FROM @quality_details UNION ALL FROM @quality_offers

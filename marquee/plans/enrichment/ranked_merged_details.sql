-- The details after the upsert of the relation due, ready to be repaired.
WITH merged AS (FROM @merged_details)
FROM (WITH title_details AS (FROM merged) FROM @ranked_details_copies)

-- The offers after the replacement of the relation stale, ready to be repaired.
WITH merged AS (FROM @merged_offers)
FROM (WITH watch_offers AS (FROM merged) FROM @ranked_offer_copies)

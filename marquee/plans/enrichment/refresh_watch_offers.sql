WITH stale AS (FROM @stale_offer_ids)
SELECT * EXCLUDE (dt_atualizacao) FROM @merged_offers

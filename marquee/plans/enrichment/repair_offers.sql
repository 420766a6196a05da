SELECT * EXCLUDE (dt_atualizacao, kept) FROM @ranked_offer_copies WHERE kept

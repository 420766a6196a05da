-- Both word-by-word translations of each non-empty text of the relation texts.
SELECT
    text,
    string_agg(coalesce(primary_pt, piece), '' ORDER BY place) AS by_primary,
    string_agg(coalesce(fallback_pt, piece), '' ORDER BY place) AS by_fallback
FROM (
    SELECT text, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT DISTINCT text, regexp_extract_all(text, '\pL+|\PL+') AS pieces FROM texts)
)
LEFT JOIN lexicon ON word = lower(piece)
GROUP BY text

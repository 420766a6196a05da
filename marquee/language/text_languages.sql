-- For each text of the relation texts that has a known word, the language with the most of them.
SELECT text, lang
FROM (
    SELECT text, lower(unnest(regexp_extract_all(text, '\pL+'))) AS word
    FROM (SELECT DISTINCT text FROM texts)
)
JOIN lexicon USING (word)
GROUP BY text, lang
QUALIFY row_number() OVER (PARTITION BY text ORDER BY count(*) DESC, lang) = 1

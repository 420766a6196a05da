WITH
names AS (
    FROM reference_names QUALIFY row_id = max(row_id) OVER (PARTITION BY kind, code)
),
titles AS (
    SELECT
        media_type, id, original_language,
        coalesce(details.origin_country, listing.origin_country) AS origin_country,
        production_countries, production_countries_iso, spoken_languages, spoken_languages_iso
    FROM @current_listing_rows listing
    LEFT JOIN @current_details_rows details USING (media_type, id)
)
SELECT
    media_type, id,
    (
        SELECT coalesce(name_pt, english_name, name)
        FROM names WHERE kind = 'language' AND code = original_language
    ) AS language_name,
    origin_country,
    (
        SELECT name_pt FROM names WHERE kind = 'country' AND code = origin_country[1]
    ) AS origin_country_name,
    CASE WHEN len(production_countries_iso) > 0 THEN (
        SELECT coalesce(string_agg(coalesce(name_pt, iso), ', ' ORDER BY place), '')
        FROM unnest(production_countries_iso) WITH ORDINALITY AS item(iso, place)
        LEFT JOIN names ON kind = 'country' AND code = iso
    ) ELSE production_countries END AS production_countries,
    CASE WHEN len(spoken_languages_iso) > 0 THEN (
        SELECT coalesce(string_agg(coalesce(name_pt, english_name, iso), ', ' ORDER BY place), '')
        FROM unnest(spoken_languages_iso) WITH ORDINALITY AS item(iso, place)
        LEFT JOIN names ON kind = 'language' AND code = iso
    ) ELSE spoken_languages END AS spoken_languages
FROM titles

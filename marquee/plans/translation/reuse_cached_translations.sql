WITH
cache AS (FROM title_details QUALIFY row_id = max(row_id) OVER (PARTITION BY media_type, id)),
fields AS (
    SELECT
        media_type, id,
        unnest(['overview', 'tagline', 'keywords']) AS field,
        unnest([doc ->> 'overview', nullif(doc ->> 'tagline', ''), lists.keywords]) AS source_text,
        unnest([picks.overview_pt, picks.tagline_pt, NULL]) AS native,
        unnest([cache.overview_en, cache.tagline, cache.keywords]) AS cached_source,
        unnest([cache.overview_pt, cache.tagline_pt, cache.keywords_pt]) AS cached
    FROM @latest_detail_responses
    JOIN @extract_name_lists lists USING (media_type, id)
    JOIN @extract_regional_picks picks USING (media_type, id)
    LEFT JOIN cache USING (media_type, id)
)
SELECT
    media_type, id, field, source_text,
    coalesce(native, if(nullif(source_text, '') = cached_source, nullif(cached, ''), NULL))
        AS text_pt,
    CASE WHEN native IS NOT NULL THEN 'native' WHEN text_pt IS NOT NULL THEN 'cache' ELSE 'none' END
        AS origin
FROM fields

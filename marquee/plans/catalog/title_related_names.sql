WITH
titles AS (FROM @current_listing_rows),
details AS (FROM @current_details_rows),
lists AS (
    SELECT media_type, id, true AS recommended,
        string_split(recommended_ids, ', ') AS ids, string_split(recommended_titles, ', ') AS names
    FROM details
    UNION ALL
    SELECT
        media_type, id, false, string_split(similar_ids, ', '), string_split(similar_titles, ', ')
    FROM details
),
pairs AS (
    SELECT media_type, id, recommended,
        unnest(ids) AS item, unnest(names) AS name, generate_subscripts(ids, 1) AS place
    FROM lists
),
shown AS (
    SELECT pairs.*, if(trim(title, ' ') != '', trim(title, ' '), name) AS label
    FROM pairs
    LEFT JOIN titles ON titles.media_type = pairs.media_type
        AND titles.id = if(regexp_full_match(item, '[0-9]+'), try_cast(item AS BIGINT), NULL)
    WHERE item IS NOT NULL AND name IS NOT NULL
),
joined AS (
    SELECT
        media_type, id,
        string_agg(label, ', ' ORDER BY place) FILTER (recommended) AS recommended_labels,
        string_agg(label, ', ' ORDER BY place) FILTER (NOT recommended) AS similar_labels
    FROM shown
    GROUP BY ALL
)
SELECT
    media_type, id,
    coalesce(recommended_labels, recommended_titles) AS recommended_titles,
    coalesce(similar_labels, similar_titles) AS similar_titles
FROM titles
LEFT JOIN details USING (media_type, id)
LEFT JOIN joined USING (media_type, id)

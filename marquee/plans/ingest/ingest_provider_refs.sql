WITH
overrides AS (
    SELECT unnest(map_entries(body::JSON::MAP(VARCHAR, VARCHAR)), recursive := true)
    FROM job_files
    WHERE path = 'providers/overrides.json'
),
folded AS (
    SELECT
        *,
        regexp_replace(
            regexp_replace(provider_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
            ' ((Amazon|Apple TV|Apple) Channels?|(Plus )?Premium|(Standard )?with Ads)$', '', 'i'
        ) AS rest
    FROM provider_refs
)
SELECT
    media_type, provider_id, provider_name,
    try_cast(try_cast(display_priorities AS JSON) ->> 'BR' AS INT) AS display_priority_br,
    coalesce(value, rest) AS canonical_name,
    logo_path
FROM folded LEFT JOIN overrides ON key = rest

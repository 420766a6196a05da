SELECT
    media_type, id, year, title, popularity, runtime_minutes, director, streaming_providers,
    in_theaters
FROM @weekly_catalog

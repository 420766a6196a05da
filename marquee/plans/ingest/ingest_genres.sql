SELECT
    if(path = 'genres/tv.json', 'tv', 'movie') AS media_type,
    (item ->> 'id')::INT AS id,
    item ->> 'name' AS name
FROM job_files, unnest(body -> '$[*]') AS elements(item)
WHERE path IN ('genres/movie.json', 'genres/tv.json')

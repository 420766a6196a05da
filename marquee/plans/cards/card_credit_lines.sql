SELECT
    media_type, id,
    list_filter([
        'Diretor: ' || nullif(director, ''),
        'Criador(es): ' || nullif(created_by, ''),
        'Elenco: ' || nullif(actor_names, ''),
        'Roteiro: ' || nullif(screenplay, ''),
        'Trilha sonora: ' || nullif(music_composer, ''),
        'Produção: ' || nullif(producer, ''),
        'Fotografia: ' || nullif(cinematographer, ''),
        'Montagem: ' || nullif(editor, '')
    ], lambda line: line IS NOT NULL) AS credit_lines,
    CASE
        WHEN certification = 'L' THEN 'Livre para todas as idades'
        WHEN certification IN ('10', '12', '14', '16', '18')
            THEN 'Não recomendado para menores de ' || certification || ' anos'
        ELSE certification
    END AS certification_text
FROM @current_details_rows

-- Landed files that cannot be read as their source's snapshot shape, with the reason.
SELECT path, source, problem FROM (
    SELECT path, source,
           CASE WHEN NOT json_valid(content) THEN 'unparsable'
                WHEN source = 'adzuna' AND json_type(CAST(content AS JSON)) <> 'ARRAY' THEN 'not_array'
                WHEN source = 'france_travail'
                     AND (json_type(CAST(content AS JSON)) <> 'OBJECT'
                          OR coalesce(json_type(CAST(content AS JSON), '$.resultats'), 'NONE') <> 'ARRAY')
                     THEN 'no_resultats'
           END AS problem
    FROM raw_files
)
WHERE problem IS NOT NULL

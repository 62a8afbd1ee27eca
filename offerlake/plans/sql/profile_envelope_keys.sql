-- The top-level keys of every parsable France Travail envelope that is an object.
SELECT path, unnest(json_keys(CAST(content AS JSON))) AS key
FROM raw_files
WHERE source = 'france_travail' AND json_valid(content) AND json_type(CAST(content AS JSON)) = 'OBJECT'

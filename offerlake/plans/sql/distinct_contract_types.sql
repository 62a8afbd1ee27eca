-- Distinct raw contract types of Adzuna object records, NULL for absent and null together.
WITH docs AS (
    SELECT json_extract(CAST(content AS JSON), '$[*]') AS items
    FROM raw_files
    WHERE source = 'adzuna' AND json_valid(content) AND json_type(CAST(content AS JSON)) = 'ARRAY'
), recs AS (
    SELECT unnest(CASE WHEN len(items) > 0 AND json_type(items[1]) = 'ARRAY'
                       THEN flatten(list_transform(items, lambda x: CASE WHEN json_type(x) = 'ARRAY'
                                                                         THEN json_extract(x, '$[*]') ELSE [x] END))
                       ELSE items END) AS rec
    FROM docs
)
SELECT DISTINCT CASE WHEN json_type(rec, '$.contract_type') = 'VARCHAR'
                     THEN json_extract_string(rec, '$.contract_type') END AS contract_type
FROM recs
WHERE json_type(rec) = 'OBJECT'

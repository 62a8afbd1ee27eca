-- Every element of resultats in each parsable France Travail envelope, with its JSON kind and id.
WITH envelopes AS (
    SELECT path, snapshot_date, json_extract(CAST(content AS JSON), '$.resultats[*]') AS recs
    FROM raw_files
    WHERE source = 'france_travail' AND json_valid(content)
      AND json_type(CAST(content AS JSON)) = 'OBJECT'
      AND json_type(CAST(content AS JSON), '$.resultats') = 'ARRAY'
), items AS (
    SELECT path, snapshot_date, i, recs[i + 1] AS rec
    FROM envelopes, LATERAL (SELECT unnest(range(len(recs))) AS i)
)
SELECT path, snapshot_date, CAST(i AS INTEGER) AS pos,
       CASE json_type(rec) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       CASE WHEN json_type(rec) <> 'OBJECT' THEN NULL
            WHEN json_type(rec, '$.id') = 'VARCHAR' THEN json_extract_string(rec, '$.id')
            WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.id') AS VARCHAR)
       END AS offer_id
FROM items

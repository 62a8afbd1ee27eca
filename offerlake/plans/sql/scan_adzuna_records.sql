-- Every element of each parsable Adzuna array, one level flattened when the first element is an array.
WITH docs AS (
    SELECT path, snapshot_date, json_extract(CAST(content AS JSON), '$[*]') AS items
    FROM raw_files
    WHERE source = 'adzuna' AND json_valid(content) AND json_type(CAST(content AS JSON)) = 'ARRAY'
), flat AS (
    SELECT path, snapshot_date,
           CASE WHEN len(items) > 0 AND json_type(items[1]) = 'ARRAY'
                THEN flatten(list_transform(items, lambda x: CASE WHEN json_type(x) = 'ARRAY'
                                                                  THEN json_extract(x, '$[*]') ELSE [x] END))
                ELSE items END AS recs
    FROM docs
), items AS (
    SELECT path, snapshot_date, i, recs[i + 1] AS rec
    FROM flat, LATERAL (SELECT unnest(range(len(recs))) AS i)
)
SELECT path, snapshot_date, CAST(i AS INTEGER) AS pos,
       CASE json_type(rec) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       CASE WHEN json_type(rec) <> 'OBJECT' THEN NULL
            WHEN json_type(rec, '$.id') = 'VARCHAR' THEN json_extract_string(rec, '$.id')
            WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.id') AS VARCHAR)
       END AS offer_id
FROM items

-- One row per (source, id) over all days: first and last day seen, rows, and the latest row's fields.
WITH docs AS (
    SELECT path, source, snapshot_date, landed_at, CAST(content AS JSON) AS doc
    FROM raw_files WHERE json_valid(content)
), lists AS (
    SELECT path, source, snapshot_date, landed_at,
           CASE WHEN source = 'adzuna' AND json_type(doc) = 'ARRAY' THEN (
                    CASE WHEN json_array_length(doc) > 0 AND json_type(doc, '$[0]') = 'ARRAY'
                         THEN flatten(list_transform(json_extract(doc, '$[*]'), lambda x: CASE WHEN json_type(x) = 'ARRAY'
                                                      THEN json_extract(x, '$[*]') ELSE [x] END))
                         ELSE json_extract(doc, '$[*]') END)
                WHEN source = 'france_travail' AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.resultats') = 'ARRAY'
                THEN json_extract(doc, '$.resultats[*]') END AS recs
    FROM docs
), items AS (
    SELECT path, source, snapshot_date, landed_at, i AS pos, recs[i + 1] AS rec
    FROM lists, LATERAL (SELECT unnest(range(coalesce(len(recs), 0))) AS i)
), rows AS (
    SELECT source, snapshot_date, landed_at, path, pos,
           CASE WHEN json_type(rec, '$.id') = 'VARCHAR' THEN json_extract_string(rec, '$.id')
                WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$.id') AS VARCHAR) END AS id,
           CASE WHEN source = 'adzuna' THEN CASE WHEN json_type(rec, '$.title') = 'VARCHAR' THEN json_extract_string(rec, '$.title')
                WHEN json_type(rec, '$.title') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$.title') AS VARCHAR) END ELSE CASE WHEN json_type(rec, '$.intitule') = 'VARCHAR' THEN json_extract_string(rec, '$.intitule')
                WHEN json_type(rec, '$.intitule') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$.intitule') AS VARCHAR) END END AS title,
           CASE WHEN source = 'adzuna' THEN CASE WHEN json_type(rec, '$.company.display_name') = 'VARCHAR' THEN json_extract_string(rec, '$.company.display_name')
                WHEN json_type(rec, '$.company.display_name') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$.company.display_name') AS VARCHAR) END ELSE CASE WHEN json_type(rec, '$.entreprise.nom') = 'VARCHAR' THEN json_extract_string(rec, '$.entreprise.nom')
                WHEN json_type(rec, '$.entreprise.nom') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$.entreprise.nom') AS VARCHAR) END END AS company,
           CASE WHEN source = 'adzuna' THEN (CASE CASE WHEN json_type(rec, '$.contract_type') = 'VARCHAR' THEN json_extract_string(rec, '$.contract_type')
                WHEN json_type(rec, '$.contract_type') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$.contract_type') AS VARCHAR) END WHEN 'permanent' THEN 'CDI' WHEN 'contract' THEN 'CDD'
                                                  ELSE CASE WHEN json_type(rec, '$.contract_type') = 'VARCHAR' THEN json_extract_string(rec, '$.contract_type')
                WHEN json_type(rec, '$.contract_type') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$.contract_type') AS VARCHAR) END END)
                ELSE CASE WHEN json_type(rec, '$.typeContrat') = 'VARCHAR' THEN json_extract_string(rec, '$.typeContrat')
                WHEN json_type(rec, '$.typeContrat') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$.typeContrat') AS VARCHAR) END END AS contract_type,
           CASE WHEN source = 'adzuna' THEN CASE WHEN json_type(rec, '$.created') = 'VARCHAR' THEN json_extract_string(rec, '$.created')
                WHEN json_type(rec, '$.created') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$.created') AS VARCHAR) END ELSE CASE WHEN json_type(rec, '$.dateCreation') = 'VARCHAR' THEN json_extract_string(rec, '$.dateCreation')
                WHEN json_type(rec, '$.dateCreation') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(rec, '$.dateCreation') AS VARCHAR) END END AS date_creation
    FROM items WHERE json_type(rec) = 'OBJECT'
), ranked AS (
    SELECT *, min(snapshot_date) OVER g AS first_seen, max(snapshot_date) OVER g AS last_seen,
           count(*) OVER g AS n_rows,
           row_number() OVER (PARTITION BY source, id ORDER BY snapshot_date DESC, landed_at DESC, path DESC, pos DESC) AS rn
    FROM rows WHERE id IS NOT NULL
    WINDOW g AS (PARTITION BY source, id)
)
SELECT source, id, first_seen, last_seen, n_rows, title, company, contract_type, date_creation
FROM ranked WHERE rn = 1

-- Per source and snapshot day: files landed, records written as JSON Lines, unparsable files.
WITH files AS (
    SELECT source, snapshot_date, json_valid(content) AS ok,
           CASE WHEN json_valid(content) THEN CAST(content AS JSON) END AS doc
    FROM raw_files
), sized AS (
    SELECT source, snapshot_date, ok,
           CASE WHEN NOT ok THEN 0
                WHEN source = 'france_travail' THEN 1
                WHEN json_type(doc) <> 'ARRAY' THEN 0
                WHEN json_array_length(doc) > 0 AND json_type(doc, '$[0]') = 'ARRAY'
                     THEN list_sum(list_transform(json_extract(doc, '$[*]'),
                                   lambda x: CASE WHEN json_type(x) = 'ARRAY' THEN json_array_length(x) ELSE 1 END))
                ELSE json_array_length(doc) END AS n
    FROM files
)
SELECT source, snapshot_date, count(*) AS n_files, CAST(sum(n) AS BIGINT) AS n_records,
       count(*) FILTER (WHERE NOT ok) AS n_unparsable
FROM sized
GROUP BY source, snapshot_date

-- Offers of the pages each search request keeps under the paging stop rules (at most 5 pages).
WITH parsed AS (
    SELECT request_id, search_date, page, status,
           CASE WHEN status = 200 AND json_valid(body) THEN CAST(body AS JSON) END AS doc
    FROM adzuna_pages
), flagged AS (
    SELECT *, doc IS NOT NULL AS ok,
           CASE WHEN json_type(doc, '$.results') = 'ARRAY' THEN json_array_length(doc, '$.results') ELSE 0 END AS n_offers,
           coalesce(TRY_CAST(json_extract(doc, '$.count') AS BIGINT), 0) AS cnt
    FROM parsed
), running AS (
    SELECT *,
           row_number() OVER w = page AS contiguous,
           bool_and(ok) OVER w AS ok_so_far,
           sum(CASE WHEN ok THEN n_offers ELSE 0 END) OVER w AS kept_so_far
    FROM flagged
    WINDOW w AS (PARTITION BY request_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), decided AS (
    SELECT *,
           coalesce(bool_or(kept_so_far >= cnt) OVER (PARTITION BY request_id ORDER BY page
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped_before
    FROM running
), kept AS (
    SELECT request_id, search_date, page, json_extract(doc, '$.results[*]') AS results
    FROM decided
    WHERE contiguous AND page <= 5 AND ok_so_far AND NOT stopped_before
), items AS (
    SELECT request_id, search_date, page, i, results[i + 1] AS rec
    FROM kept, LATERAL (SELECT unnest(range(coalesce(len(results), 0))) AS i)
)
SELECT request_id, search_date, CAST(page AS INTEGER) AS page, CAST(i AS INTEGER) AS pos,
       CASE WHEN json_type(rec) <> 'OBJECT' THEN NULL
            WHEN json_type(rec, '$.id') = 'VARCHAR' THEN json_extract_string(rec, '$.id')
            WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(rec, '$.id') AS VARCHAR)
       END AS offer_id
FROM items

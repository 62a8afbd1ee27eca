-- Per search request: pages landed and kept, offers kept, and the first stop rule met in page order.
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
), reasons AS (
    SELECT *,
           contiguous AND page <= 5 AND ok_so_far AND NOT stopped_before AS kept,
           CASE WHEN NOT contiguous OR stopped_before OR page > 5 THEN NULL
                WHEN NOT ok THEN 'status'
                WHEN kept_so_far >= cnt THEN 'count'
                WHEN page = 5 THEN 'max_pages' END AS reason
    FROM decided
    WHERE ok_so_far OR NOT ok
)
SELECT request_id, any_value(search_date) AS search_date,
       (SELECT count(*) FROM adzuna_pages a WHERE a.request_id = r.request_id) AS pages_landed,
       count(*) FILTER (WHERE kept) AS pages_kept,
       CAST(coalesce(sum(n_offers) FILTER (WHERE kept), 0) AS BIGINT) AS offers_kept,
       coalesce(min_by(reason, page) FILTER (WHERE reason IS NOT NULL), 'exhausted') AS stop_reason
FROM reasons r
GROUP BY request_id

-- Versions of every offer: a new one starts on each landed day whose dateActualisation changed.
WITH days AS (
    SELECT id, snapshot_date, max(dateActualisation) AS dateActualisation FROM ft_offers GROUP BY id, snapshot_date
), marked AS (
    SELECT *, row_number() OVER w AS n, lag(dateActualisation) OVER w AS before
    FROM days WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)
)
SELECT id, row_number() OVER w AS version, snapshot_date AS valid_from, lead(snapshot_date) OVER w AS valid_to,
       dateActualisation
FROM marked WHERE n = 1 OR dateActualisation IS DISTINCT FROM before
WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)

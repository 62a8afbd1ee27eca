-- One row per offer id: the latest version (snapshot_date, then dateActualisation, then description).
SELECT id, first_snapshot_date, last_snapshot_date, dateActualisation, n_rows
FROM (
    SELECT id, snapshot_date AS last_snapshot_date, dateActualisation,
           min(snapshot_date) OVER (PARTITION BY id) AS first_snapshot_date,
           count(*) OVER (PARTITION BY id) AS n_rows,
           row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST,
                              dateActualisation DESC NULLS LAST, description DESC NULLS LAST) AS rn
    FROM ft_offers
)
WHERE rn = 1

-- Ranks 101 to 150 of the newest-first ranking.
WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST,
                  dateActualisation DESC NULLS LAST, description DESC NULLS LAST) AS rn
        FROM ft_offers
    ) WHERE rn = 1
)
SELECT rank, id FROM (
    SELECT CAST(row_number() OVER (ORDER BY coalesce(try_strptime(dateCreation, '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(dateCreation, '%Y-%m-%dT%H:%M:%SZ')) DESC NULLS LAST, id) AS INTEGER) AS rank, id
    FROM current
) WHERE rank BETWEEN 101 AND 150

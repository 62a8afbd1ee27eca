-- Current offers ranked nearest first from latitude 46.0, longitude 2.0, unknown last, ties by id.
WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST,
                  dateActualisation DESC NULLS LAST, description DESC NULLS LAST) AS rn
        FROM ft_offers
    ) WHERE rn = 1
), dist AS (
    SELECT id, 2 * 6371 * asin(sqrt(
            pow(sin(radians(lieuTravail.latitude - 46.0) / 2), 2)
            + cos(radians(46.0)) * cos(radians(lieuTravail.latitude))
              * pow(sin(radians(lieuTravail.longitude - 2.0) / 2), 2))) AS distance_km
    FROM current
)
SELECT CAST(row_number() OVER (ORDER BY distance_km NULLS LAST, id) AS INTEGER) AS rank, id, distance_km
FROM dist

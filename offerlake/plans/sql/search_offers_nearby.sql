-- The 50 nearest current offers about data within 200 km of a place that pay at least 30000 a year.
WITH current AS (
    SELECT *, coalesce(try_strptime(dateCreation, '%Y-%m-%dT%H:%M:%S.%gZ'),
                       try_strptime(dateCreation, '%Y-%m-%dT%H:%M:%SZ')) AS created,
           TRY_CAST(regexp_extract(salaire.libelle, '\d+(\.\d+)?', 0) AS DOUBLE)
           * CASE split_part(salaire.libelle, ' ', 1) WHEN 'Annuel' THEN 1 WHEN 'Mensuel' THEN 12
                                                     WHEN 'Horaire' THEN 1820 END AS annual
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST,
                  dateActualisation DESC NULLS LAST, description DESC NULLS LAST) AS rn
        FROM ft_offers
    ) WHERE rn = 1
), located AS (
    SELECT *, 2 * 6371 * asin(sqrt(
        pow(sin(radians(lieuTravail.latitude - 46.0) / 2), 2)
        + cos(radians(46.0)) * cos(radians(lieuTravail.latitude))
          * pow(sin(radians(lieuTravail.longitude - 2.0) / 2), 2))) AS distance_km
    FROM current
)
SELECT CAST(row_number() OVER (ORDER BY distance_km, id) AS INTEGER) AS rank, id, distance_km
FROM located
WHERE (contains(strip_accents(lower(intitule)), 'data') OR contains(strip_accents(lower(description)), 'data'))
  AND distance_km <= 200 AND annual >= 30000
ORDER BY rank LIMIT 50

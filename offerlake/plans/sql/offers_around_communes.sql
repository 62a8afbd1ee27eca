-- Current offers per commune, and within 30 km (haversine, Earth radius 6371 km) of the mean place of its own offers.
WITH current AS (
  SELECT id, lieuTravail.commune AS commune, lieuTravail.latitude AS lat, lieuTravail.longitude AS lon FROM ft_offers
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST, dateActualisation DESC NULLS LAST,
    description DESC NULLS LAST, commune DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
), placed AS (
  SELECT * FROM current WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), centres AS (
  SELECT commune, count(*) AS n_own, avg(lat) AS lat0, avg(lon) AS lon0 FROM placed WHERE commune IS NOT NULL GROUP BY commune
)
SELECT c.commune, c.n_own, (
  SELECT count(*) FROM placed p
  WHERE 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(p.lat - c.lat0) / 2), 2)
    + cos(radians(c.lat0)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - c.lon0) / 2), 2)))) <= 30
) AS n_nearby
FROM centres c

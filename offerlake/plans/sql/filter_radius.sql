-- Rows within 150 km (haversine, Earth radius 6371 km) of latitude 46.0, longitude 2.0.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE 2 * 6371 * asin(sqrt(
        pow(sin(radians(lieuTravail.latitude - 46.0) / 2), 2)
        + cos(radians(46.0)) * cos(radians(lieuTravail.latitude))
          * pow(sin(radians(lieuTravail.longitude - 2.0) / 2), 2))) <= 150

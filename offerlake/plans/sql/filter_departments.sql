-- Rows whose commune belongs to one of the requested departments.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE lieuTravail.commune IN (SELECT code FROM geo_communes WHERE codeDepartement IN ('75', '13'))

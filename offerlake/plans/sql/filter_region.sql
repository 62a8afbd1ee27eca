-- Rows whose commune's department lies in the requested region.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE lieuTravail.commune IN (
    SELECT c.code FROM geo_communes c JOIN geo_departments d ON c.codeDepartement = d.code
    WHERE d.region.code = '11'
)

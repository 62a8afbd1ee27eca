-- Rows whose contract label ends with a length of 3 to 6 months.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE TRY_CAST(regexp_extract(typeContratLibelle, ' - (\d+) Mois$', 1) AS INTEGER) BETWEEN 3 AND 6

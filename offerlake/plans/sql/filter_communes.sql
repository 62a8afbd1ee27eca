-- Rows located in one of five communes.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE lieuTravail.commune IN ('75056', '01001', '2A001', '13001', '69001')

-- Rows whose occupation code starts with the domain letter.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE starts_with(romeCode, 'M')

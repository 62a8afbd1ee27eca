-- Rows created in the 7 days up to 2026-04-20T00:00:00Z, both ends included.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE coalesce(try_strptime(dateCreation, '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(dateCreation, '%Y-%m-%dT%H:%M:%SZ')) BETWEEN TIMESTAMP '2026-04-13 00:00:00' AND TIMESTAMP '2026-04-20 00:00:00'

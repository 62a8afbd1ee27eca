-- Rows created between two instants, both included.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE coalesce(try_strptime(dateCreation, '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(dateCreation, '%Y-%m-%dT%H:%M:%SZ')) BETWEEN TIMESTAMP '2026-03-10 00:00:00' AND TIMESTAMP '2026-03-16 23:59:59'

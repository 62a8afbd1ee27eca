-- Rows open to disabled workers and flagged as short of candidates.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE accessibleTH AND offresManqueCandidats

-- Rows of companies that employ workers with disabilities.
SELECT id, snapshot_date, dateActualisation FROM ft_offers WHERE entreprise.entrepriseAdaptee

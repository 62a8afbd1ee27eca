-- Rows whose contract type, experience, origin and sector codes are all among the requested ones.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE typeContrat IN ('CDD', 'MIS') AND experienceExige = 'E'
  AND origineOffre.origine = '2' AND secteurActivite IN ('10', '13')

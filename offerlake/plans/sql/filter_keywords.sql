-- Rows whose title or description holds every keyword, case and accents ignored.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE (contains(strip_accents(lower(intitule)), 'data') OR contains(strip_accents(lower(description)), 'data'))
  AND (contains(strip_accents(lower(intitule)), 'analyse') OR contains(strip_accents(lower(description)), 'analyse'))

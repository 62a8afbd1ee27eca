-- Rows whose salary label, annualized, pays at least 30000 a year.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE TRY_CAST(regexp_extract(salaire.libelle, '\d+(\.\d+)?', 0) AS DOUBLE)
      * CASE split_part(salaire.libelle, ' ', 1) WHEN 'Annuel' THEN 1 WHEN 'Mensuel' THEN 12
                                                WHEN 'Horaire' THEN 1820 END >= 30000

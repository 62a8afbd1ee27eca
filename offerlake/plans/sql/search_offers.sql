-- The 50 newest current offers about data, permanent or fixed-term, of a non-executive qualification.
WITH current AS (
    SELECT *, coalesce(try_strptime(dateCreation, '%Y-%m-%dT%H:%M:%S.%gZ'),
                       try_strptime(dateCreation, '%Y-%m-%dT%H:%M:%SZ')) AS created,
           TRY_CAST(regexp_extract(salaire.libelle, '\d+(\.\d+)?', 0) AS DOUBLE)
           * CASE split_part(salaire.libelle, ' ', 1) WHEN 'Annuel' THEN 1 WHEN 'Mensuel' THEN 12
                                                     WHEN 'Horaire' THEN 1820 END AS annual
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST,
                  dateActualisation DESC NULLS LAST, description DESC NULLS LAST) AS rn
        FROM ft_offers
    ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY created DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, dateCreation, intitule, typeContrat
FROM current
WHERE (contains(strip_accents(lower(intitule)), 'data') OR contains(strip_accents(lower(description)), 'data'))
  AND typeContrat IN ('CDI', 'CDD') AND qualificationCode IN ('1', '2', '3', '4', '5', '6', '7', '8')
ORDER BY rank LIMIT 50

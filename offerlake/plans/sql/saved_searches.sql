-- First page (50, newest first) and total of five searches over the current offers.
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
), matches AS (
    SELECT 1 AS search, id, created FROM current
    WHERE (contains(strip_accents(lower(intitule)), 'data') OR contains(strip_accents(lower(description)), 'data'))
      AND typeContrat IN ('CDI', 'CDD') AND dureeTravailLibelleConverti = 'Temps plein' AND annual >= 24000
    UNION ALL
    SELECT 2, id, created FROM current
    WHERE lieuTravail.commune IN (SELECT code FROM geo_communes WHERE codeDepartement IN ('75', '01'))
      AND coalesce(TRY_CAST(nullif(regexp_extract(experienceLibelle, '(\d+) Mois', 1), '') AS INTEGER),
                   12 * TRY_CAST(nullif(regexp_extract(experienceLibelle, '(\d+) An\(s\)', 1), '') AS INTEGER)) < 12
      AND origineOffre.origine = '1'
      AND created BETWEEN TIMESTAMP '2026-03-27 00:00:00' AND TIMESTAMP '2026-04-26 00:00:00'
    UNION ALL
    SELECT 3, id, created FROM current
    WHERE TRY_CAST(regexp_extract(dureeTravailLibelle, '^(\d+)H', 1) AS INTEGER) * 60
          + coalesce(TRY_CAST(nullif(regexp_extract(dureeTravailLibelle, '^\d+H(\d\d)', 1), '') AS INTEGER), 0) >= 2100
      AND TRY_CAST(regexp_extract(typeContratLibelle, ' - (\d+) Mois$', 1) AS INTEGER) <= 12
      AND qualificationCode IN ('1', '2', '3', '4', '5', '6', '7', '8') AND created >= TIMESTAMP '2026-03-15 00:00:00'
    UNION ALL
    SELECT 4, id, created FROM current
    WHERE lieuTravail.commune = '75056'
      AND lower(trim(natureContrat, E' \t\r\n ')) IN (SELECT lower(trim(libelle, E' \t\r\n ')) FROM referentials WHERE kind = 'naturesContrats' AND code = 'E1')
    UNION ALL
    SELECT 5, id, created FROM current
    WHERE experienceExige = 'E' AND len(list_intersect(
        list_transform(formations, lambda x: lower(trim(x.niveauLibelle, E' \t\r\n '))),
        (SELECT list(l) FROM (SELECT lower(trim(libelle, E' \t\r\n ')) AS l FROM referentials WHERE kind = 'niveauxFormations' AND code = 'NV3'))
    )) > 0
)
SELECT search, CAST(rank AS INTEGER) AS rank, id, total FROM (
    SELECT search, id, row_number() OVER (PARTITION BY search ORDER BY created DESC NULLS LAST, id) AS rank,
           count(*) OVER (PARTITION BY search) AS total
    FROM matches
) WHERE rank <= 50

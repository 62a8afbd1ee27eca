-- Current offers per non-null value of each search facet.
WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST,
                  dateActualisation DESC NULLS LAST, description DESC NULLS LAST) AS rn
        FROM ft_offers
    ) WHERE rn = 1
), facets AS (
    SELECT 'typeContrat' AS filtre, typeContrat AS valeur FROM current
    UNION ALL SELECT 'experienceExige', experienceExige FROM current
    UNION ALL SELECT 'qualificationCode', qualificationCode FROM current
    UNION ALL SELECT 'natureContrat', natureContrat FROM current
    UNION ALL SELECT 'romeCode', romeCode FROM current
)
SELECT filtre, valeur, count(*) AS n FROM facets WHERE valeur IS NOT NULL GROUP BY filtre, valeur

-- Annualized salary statistics of current offers per occupation code.
WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST,
                  dateActualisation DESC NULLS LAST, description DESC NULLS LAST) AS rn
        FROM ft_offers
    ) WHERE rn = 1
), annual AS (
    SELECT romeCode,
           TRY_CAST(regexp_extract(salaire.libelle, '\d+(\.\d+)?', 0) AS DOUBLE)
           * CASE split_part(salaire.libelle, ' ', 1) WHEN 'Annuel' THEN 1 WHEN 'Mensuel' THEN 12
                                                     WHEN 'Horaire' THEN 1820 END AS a
    FROM current
)
SELECT romeCode AS rome_code, count(*) AS n, min(a) AS min_annual, max(a) AS max_annual,
       avg(a) AS avg_annual, median(a) AS median_annual
FROM annual
WHERE a IS NOT NULL
GROUP BY romeCode

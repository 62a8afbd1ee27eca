-- Current offers per department of their commune, with the department's label and region.
WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST,
                  dateActualisation DESC NULLS LAST, description DESC NULLS LAST) AS rn
        FROM ft_offers
    ) WHERE rn = 1
), communes AS (
    SELECT DISTINCT code, codeDepartement FROM geo_communes
)
SELECT c.codeDepartement AS department_code,
       regexp_replace(d.libelle, '^[\s\x{85}\x{a0}\x{1c}-\x{1f}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1c}-\x{1f}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS department_libelle,
       d.region.code AS region_code,
       count(*) AS n_offers
FROM current o
LEFT JOIN communes c ON o.lieuTravail.commune = c.code
LEFT JOIN geo_departments d ON c.codeDepartement = d.code
GROUP BY 1, 2, 3

-- Per skill label, current offers listing it and current offers requiring it.
WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST,
                  dateActualisation DESC NULLS LAST, description DESC NULLS LAST) AS rn
        FROM ft_offers
    ) WHERE rn = 1
), skills AS (
    SELECT id, regexp_replace(s.libelle, '^[\s\x{85}\x{a0}\x{1c}-\x{1f}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1c}-\x{1f}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS libelle, s.exigence
    FROM (SELECT id, unnest(competences) AS s FROM current)
)
SELECT libelle, count(DISTINCT id) AS n_offers, count(DISTINCT CASE WHEN exigence = 'E' THEN id END) AS n_required
FROM skills
WHERE libelle IS NOT NULL AND libelle <> ''
GROUP BY libelle

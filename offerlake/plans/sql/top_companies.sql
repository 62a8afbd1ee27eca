-- The twenty companies with the most current offers, ties by name.
WITH current AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST,
              dateActualisation DESC NULLS LAST, description DESC NULLS LAST) AS rn
    FROM ft_offers
), named AS (
    SELECT regexp_replace(entreprise.nom, '^[\s\x{85}\x{a0}\x{1c}-\x{1f}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1c}-\x{1f}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS company FROM current WHERE rn = 1
), counted AS (
    SELECT company, count(*) AS n_offers FROM named WHERE company IS NOT NULL AND company <> '' GROUP BY company
)
SELECT CAST(row_number() OVER (ORDER BY n_offers DESC, company) AS INTEGER) AS rank, company, n_offers
FROM counted
ORDER BY rank
LIMIT 20

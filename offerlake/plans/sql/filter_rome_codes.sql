-- Rows of occupations whose code ends in an even digit, in the two activities most frequent among them.
WITH requested AS (
    SELECT id, snapshot_date, dateActualisation, romeCode, codeNAF FROM ft_offers
    WHERE romeCode IN (
        SELECT code FROM referentials WHERE kind = 'metiers' AND right(code, 1) IN ('0', '2', '4', '6', '8')
    )
)
SELECT * FROM requested
WHERE codeNAF IN (
    SELECT codeNAF FROM requested WHERE codeNAF IS NOT NULL GROUP BY codeNAF ORDER BY count(*) DESC, codeNAF LIMIT 2
)

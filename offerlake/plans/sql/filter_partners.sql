-- Rows listing none of the partner sites whose name starts with A to M.
WITH names AS (
    SELECT DISTINCT p.nom AS nom
    FROM (SELECT unnest(origineOffre.partenaires) AS p FROM ft_offers)
    WHERE regexp_matches(p.nom, '^[A-M]')
)
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE NOT coalesce(len(list_intersect(
    list_transform(origineOffre.partenaires, lambda x: x.nom), (SELECT list(nom) FROM names)
)) > 0, false)

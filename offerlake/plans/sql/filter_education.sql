-- Rows asking for the education level whose code is NV2, by its label.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE len(list_intersect(
    list_transform(formations, lambda x: lower(trim(x.niveauLibelle, E' \t\r\n '))),
    (SELECT list(lower(trim(libelle, E' \t\r\n '))) FROM referentials WHERE kind = 'niveauxFormations' AND code = 'NV2')
)) > 0

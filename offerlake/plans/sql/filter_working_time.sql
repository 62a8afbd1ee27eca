-- Rows by stated working time: 0 not stated, 1 full time, 2 part time.
SELECT 0 AS dureeHebdo, id, snapshot_date, dateActualisation FROM ft_offers WHERE dureeTravailLibelleConverti IS NULL
UNION ALL
SELECT 1, id, snapshot_date, dateActualisation FROM ft_offers WHERE dureeTravailLibelleConverti = 'Temps plein'
UNION ALL
SELECT 2, id, snapshot_date, dateActualisation FROM ft_offers WHERE dureeTravailLibelleConverti = 'Temps partiel'

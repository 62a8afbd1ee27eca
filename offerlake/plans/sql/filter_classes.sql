-- Rows of a non-executive qualification in part-time work.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE qualificationCode IN ('1', '2', '3', '4', '5', '6', '7', '8')
  AND dureeTravailLibelleConverti = 'Temps partiel'

-- Rows whose weekly working time, read from the start of its label, lies in 30:00 to 36:00.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE TRY_CAST(regexp_extract(dureeTravailLibelle, '^(\d+)H', 1) AS INTEGER) * 60
      + coalesce(TRY_CAST(nullif(regexp_extract(dureeTravailLibelle, '^\d+H(\d\d)', 1), '') AS INTEGER), 0)
      BETWEEN 1800 AND 2160

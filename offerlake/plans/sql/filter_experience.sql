-- Rows whose experience label asks for 12 to 36 months.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE coalesce(TRY_CAST(nullif(regexp_extract(experienceLibelle, '(\d+) Mois', 1), '') AS INTEGER),
               12 * TRY_CAST(nullif(regexp_extract(experienceLibelle, '(\d+) An\(s\)', 1), '') AS INTEGER))
      BETWEEN 12 AND 36

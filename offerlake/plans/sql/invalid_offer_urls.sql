-- URL fields of offers that are not an http(s) URL with a non-empty host (no white space) and at most 2,083 characters.
WITH urls AS (
    SELECT id, snapshot_date, 'entreprise.logo' AS field, entreprise.logo AS url FROM ft_offers
    UNION ALL SELECT id, snapshot_date, 'entreprise.url', entreprise.url FROM ft_offers
    UNION ALL SELECT id, snapshot_date, 'contact.urlRecruteur', contact.urlRecruteur FROM ft_offers
    UNION ALL SELECT id, snapshot_date, 'contact.urlPostulation', contact.urlPostulation FROM ft_offers
    UNION ALL SELECT id, snapshot_date, 'origineOffre.urlOrigine', origineOffre.urlOrigine FROM ft_offers
    UNION ALL
    SELECT id, snapshot_date, 'origineOffre.partenaires.' || CAST(i AS VARCHAR) || '.' || k AS field,
           CASE k WHEN 'url' THEN origineOffre.partenaires[i + 1].url ELSE origineOffre.partenaires[i + 1].logo END
    FROM ft_offers, LATERAL (SELECT unnest(range(coalesce(len(origineOffre.partenaires), 0))) AS i),
         (VALUES ('url'), ('logo')) AS kinds(k)
)
SELECT id, snapshot_date, field, url FROM urls
WHERE url IS NOT NULL
  AND NOT (regexp_matches(url, '^(?i:https?)://([^/?#\s]*@)?[^/?#\s:@][^/?#\s@]*([/?#].*)?$') AND length(url) <= 2083)

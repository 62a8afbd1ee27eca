-- Rows asking for the driving licence whose code is B.
SELECT id, snapshot_date, dateActualisation FROM ft_offers
WHERE len(list_intersect(
    list_transform(permis, lambda x: regexp_replace(x.libelle, '^[\s\x{85}\x{a0}\x{1c}-\x{1f}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1c}-\x{1f}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')),
    (SELECT list(regexp_replace(libelle, '^[\s\x{85}\x{a0}\x{1c}-\x{1f}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1c}-\x{1f}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) FROM referentials WHERE kind = 'permis' AND code = 'B')
)) > 0

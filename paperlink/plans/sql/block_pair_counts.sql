-- Per title-initials key shared by both catalogs: member counts and candidate pairs.
WITH s AS (SELECT catalog, k, count(DISTINCT paper_id) AS n
           FROM (SELECT catalog, paper_id, array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS k FROM (SELECT 'a' AS catalog, * FROM papers_a UNION ALL SELECT 'b' AS catalog, * FROM papers_b) r) WHERE k <> '' GROUP BY ALL)
SELECT x.k AS block_key, x.n AS n_a, y.n AS n_b, x.n * y.n AS pairs
FROM s x JOIN s y ON x.k = y.k WHERE x.catalog = 'a' AND y.catalog = 'b'

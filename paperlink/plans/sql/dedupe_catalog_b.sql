-- Distinct catalog B id pairs (id1 < id2) with equal title initials.
WITH kb AS (SELECT DISTINCT paper_id, array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS k FROM papers_b)
SELECT DISTINCT x.paper_id AS id1, y.paper_id AS id2
FROM kb x JOIN kb y ON x.k = y.k
WHERE x.k <> '' AND x.paper_id < y.paper_id

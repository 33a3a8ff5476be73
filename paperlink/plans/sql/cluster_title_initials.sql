WITH RECURSIVE members AS (
    SELECT DISTINCT k, node FROM (
        SELECT array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS k, 'a:' || paper_id AS node FROM papers_a
        UNION ALL
        SELECT array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS k, 'b:' || paper_id AS node FROM papers_b
    ) m
    WHERE k <> '' AND k IN (SELECT array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') FROM papers_a)
                  AND k IN (SELECT array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') FROM papers_b)
), edges AS (
    SELECT m.node AS s, f.first AS d FROM members m JOIN (SELECT k, min(node) AS first FROM members GROUP BY k) f USING (k)
), und AS (
    SELECT s, d FROM edges UNION SELECT d, s FROM edges
), reach(node, label) AS (
    SELECT DISTINCT s, s FROM und
    UNION
    SELECT u.d, r.label FROM reach r JOIN und u ON u.s = r.node WHERE r.label < u.d
), clusters AS (
    SELECT node, min(label) AS cluster_id FROM reach GROUP BY node
)
SELECT node, cluster_id FROM clusters

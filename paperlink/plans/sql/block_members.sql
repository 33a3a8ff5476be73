-- Each title-initials block per catalog with signature, sorted distinct ids and their count.
SELECT catalog, k AS block_key, md5(k) AS signature, list_sort(list_distinct(list(paper_id))) AS ids,
       count(DISTINCT paper_id) AS n
FROM (SELECT catalog, paper_id, array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS k FROM (SELECT 'a' AS catalog, * FROM papers_a UNION ALL SELECT 'b' AS catalog, * FROM papers_b) r) WHERE k <> ''
GROUP BY catalog, k

-- Title-initials blocks of catalog A whose members change after lower-casing titles and
-- collapsing their whitespace runs.
WITH x AS (SELECT k, list_sort(list_distinct(list(paper_id))) AS ids
           FROM (SELECT paper_id, array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS k FROM papers_a) WHERE k <> '' GROUP BY k),
     y AS (SELECT k, list_sort(list_distinct(list(paper_id))) AS ids
           FROM (SELECT paper_id, array_to_string(list_transform(regexp_extract_all(t2, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS k
                 FROM (SELECT paper_id, regexp_replace(lower(title), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS t2 FROM papers_a))
           WHERE k <> '' GROUP BY k)
SELECT coalesce(x.k, y.k) AS block_key, x.ids AS ids_x, y.ids AS ids_y
FROM x FULL OUTER JOIN y ON x.k = y.k
WHERE x.ids IS DISTINCT FROM y.ids

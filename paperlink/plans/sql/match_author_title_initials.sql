-- Pairs whose author-word initials followed by title-word initials are equal.
WITH ka AS (SELECT paper_id, array_to_string(list_transform(regexp_extract_all(authors, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') || array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS k FROM papers_a),
     kb AS (SELECT paper_id, array_to_string(list_transform(regexp_extract_all(authors, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') || array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS k FROM papers_b)
SELECT DISTINCT ka.paper_id AS left_id, kb.paper_id AS right_id, 1.0::DOUBLE AS score
FROM ka JOIN kb ON ka.k = kb.k
WHERE ka.k <> ''

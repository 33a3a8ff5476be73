-- Pairs whose title initials, canonical venue (first matching rule) and year all agree.
WITH canon AS (
  SELECT v.venue, (SELECT r.label FROM venue_rules r
                   WHERE r.keyword IS NULL OR contains(v.venue, r.keyword)
                   ORDER BY r.rule_no LIMIT 1) AS label
  FROM (SELECT DISTINCT venue FROM (SELECT venue FROM papers_a UNION ALL SELECT venue FROM papers_b) WHERE venue IS NOT NULL) v),
ka AS (SELECT paper_id, array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS ti, array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') || c.label || CAST(year AS VARCHAR) AS k
       FROM papers_a JOIN canon c USING (venue)),
kb AS (SELECT paper_id, array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS ti, array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') || c.label || CAST(year AS VARCHAR) AS k
       FROM papers_b JOIN canon c USING (venue))
SELECT DISTINCT ka.paper_id AS left_id, kb.paper_id AS right_id, 1.0::DOUBLE AS score
FROM ka JOIN kb ON ka.k = kb.k
WHERE ka.ti <> '' AND kb.ti <> ''

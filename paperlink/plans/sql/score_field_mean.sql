-- Saved candidate pairs scored by mean word-set Jaccard over four fields.
WITH cands AS (
  SELECT DISTINCT left_id, right_id FROM matched_pairs
  WHERE right_id IS NOT NULL
    AND left_id IN (SELECT paper_id FROM papers_a)
    AND right_id IN (SELECT paper_id FROM papers_b)),
fa AS (SELECT paper_id, list_distinct(regexp_extract_all(lower(authors), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS f_authors, list_distinct(regexp_extract_all(lower(title), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS f_title, list_distinct(regexp_extract_all(lower(CAST(year AS VARCHAR)), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS f_year, list_distinct(regexp_extract_all(lower(venue), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS f_venue FROM papers_a),
fb AS (SELECT paper_id, list_distinct(regexp_extract_all(lower(authors), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS f_authors, list_distinct(regexp_extract_all(lower(title), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS f_title, list_distinct(regexp_extract_all(lower(CAST(year AS VARCHAR)), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS f_year, list_distinct(regexp_extract_all(lower(venue), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS f_venue FROM papers_b)
SELECT c.left_id, c.right_id, max(round(((CASE WHEN x.f_authors IS NULL OR y.f_authors IS NULL OR len(x.f_authors) + len(y.f_authors) = 0 THEN 0.0 ELSE len(list_intersect(x.f_authors, y.f_authors)) / (len(x.f_authors) + len(y.f_authors) - len(list_intersect(x.f_authors, y.f_authors))) END) + (CASE WHEN x.f_title IS NULL OR y.f_title IS NULL OR len(x.f_title) + len(y.f_title) = 0 THEN 0.0 ELSE len(list_intersect(x.f_title, y.f_title)) / (len(x.f_title) + len(y.f_title) - len(list_intersect(x.f_title, y.f_title))) END) + (CASE WHEN x.f_year IS NULL OR y.f_year IS NULL OR len(x.f_year) + len(y.f_year) = 0 THEN 0.0 ELSE len(list_intersect(x.f_year, y.f_year)) / (len(x.f_year) + len(y.f_year) - len(list_intersect(x.f_year, y.f_year))) END) + (CASE WHEN x.f_venue IS NULL OR y.f_venue IS NULL OR len(x.f_venue) + len(y.f_venue) = 0 THEN 0.0 ELSE len(list_intersect(x.f_venue, y.f_venue)) / (len(x.f_venue) + len(y.f_venue) - len(list_intersect(x.f_venue, y.f_venue))) END)) / 4, 9)) AS score
FROM cands c JOIN fa x ON x.paper_id = c.left_id JOIN fb y ON y.paper_id = c.right_id
GROUP BY ALL

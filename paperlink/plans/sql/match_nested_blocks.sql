-- Pairs with equal title initials inside the same (year bin, publisher keyword) block.
WITH blk AS (
  SELECT 'a' AS catalog, paper_id, title, year, venue FROM papers_a
  UNION ALL SELECT 'b', paper_id, title, year, venue FROM papers_b),
nested AS (
  SELECT catalog, paper_id, CAST(year AS VARCHAR) AS year_label, kw AS keyword, array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS k
  FROM blk, (SELECT unnest(['sigmod', 'vldb']) AS kw) kws
  WHERE year >= 1995 AND year < 2005 AND contains(venue, kw))
SELECT DISTINCT x.paper_id AS left_id, y.paper_id AS right_id, 1.0::DOUBLE AS score
FROM nested x JOIN nested y ON x.year_label = y.year_label AND x.keyword = y.keyword AND x.k = y.k
WHERE x.catalog = 'a' AND y.catalog = 'b' AND x.k <> ''

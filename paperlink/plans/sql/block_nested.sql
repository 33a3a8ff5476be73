-- Title-initials blocks inside each (year bin, publisher keyword) block.
SELECT DISTINCT catalog, paper_id, year_label, keyword, k AS block_key
FROM (SELECT catalog, paper_id, CAST(year AS VARCHAR) AS year_label, kw AS keyword, array_to_string(list_transform(regexp_extract_all(title, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: left(w, 1)), '') AS k
      FROM (SELECT 'a' AS catalog, * FROM papers_a UNION ALL SELECT 'b' AS catalog, * FROM papers_b) r, (SELECT unnest(['sigmod', 'vldb']) AS kw) kws
      WHERE year >= 1995 AND year < 2005 AND contains(venue, kw))
WHERE k <> ''

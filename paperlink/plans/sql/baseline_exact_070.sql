-- All A-B pairs where at least three of the four fields have equal word sets.
WITH fa AS (SELECT paper_id,
         list_sort(list_distinct(regexp_extract_all(lower(authors), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS au,
         list_sort(list_distinct(regexp_extract_all(lower(title), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS ti,
         list_sort(list_distinct(regexp_extract_all(lower(CAST(year AS VARCHAR)), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS ye,
         list_sort(list_distinct(regexp_extract_all(lower(venue), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS ve
  FROM (SELECT DISTINCT * FROM papers_a)),
fb AS (SELECT paper_id,
         list_sort(list_distinct(regexp_extract_all(lower(authors), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS au,
         list_sort(list_distinct(regexp_extract_all(lower(title), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS ti,
         list_sort(list_distinct(regexp_extract_all(lower(CAST(year AS VARCHAR)), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS ye,
         list_sort(list_distinct(regexp_extract_all(lower(venue), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS ve
  FROM (SELECT DISTINCT * FROM papers_b)),
sc AS (SELECT x.paper_id AS left_id, y.paper_id AS right_id,
              round(((CASE WHEN x.au IS NULL OR y.au IS NULL THEN 0.0 WHEN x.au = y.au THEN 1.0 ELSE 0.0 END) + (CASE WHEN x.ti IS NULL OR y.ti IS NULL THEN 0.0 WHEN x.ti = y.ti THEN 1.0 ELSE 0.0 END) + (CASE WHEN x.ye IS NULL OR y.ye IS NULL THEN 0.0 WHEN x.ye = y.ye THEN 1.0 ELSE 0.0 END) + (CASE WHEN x.ve IS NULL OR y.ve IS NULL THEN 0.0 WHEN x.ve = y.ve THEN 1.0 ELSE 0.0 END)) / 4, 9) AS score
       FROM fa x, fb y)
SELECT left_id, right_id, max(score) AS score FROM sc WHERE score >= 0.7 GROUP BY ALL

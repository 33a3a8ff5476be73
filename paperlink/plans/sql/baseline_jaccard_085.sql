-- All A-B pairs whose mean word-set Jaccard over authors, title, year, venue reaches 0.85.
WITH fa AS (SELECT paper_id,
         list_distinct(regexp_extract_all(lower(authors), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS au,
         list_distinct(regexp_extract_all(lower(title), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS ti,
         list_distinct(regexp_extract_all(lower(CAST(year AS VARCHAR)), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS ye,
         list_distinct(regexp_extract_all(lower(venue), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS ve
  FROM (SELECT DISTINCT * FROM papers_a)),
fb AS (SELECT paper_id,
         list_distinct(regexp_extract_all(lower(authors), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS au,
         list_distinct(regexp_extract_all(lower(title), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS ti,
         list_distinct(regexp_extract_all(lower(CAST(year AS VARCHAR)), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS ye,
         list_distinct(regexp_extract_all(lower(venue), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS ve
  FROM (SELECT DISTINCT * FROM papers_b)),
sc AS (SELECT x.paper_id AS left_id, y.paper_id AS right_id,
              round(((CASE WHEN x.au IS NULL OR y.au IS NULL OR len(x.au) + len(y.au) = 0 THEN 0.0 ELSE len(list_intersect(x.au, y.au)) / (len(x.au) + len(y.au) - len(list_intersect(x.au, y.au))) END) + (CASE WHEN x.ti IS NULL OR y.ti IS NULL OR len(x.ti) + len(y.ti) = 0 THEN 0.0 ELSE len(list_intersect(x.ti, y.ti)) / (len(x.ti) + len(y.ti) - len(list_intersect(x.ti, y.ti))) END) + (CASE WHEN x.ye IS NULL OR y.ye IS NULL OR len(x.ye) + len(y.ye) = 0 THEN 0.0 ELSE len(list_intersect(x.ye, y.ye)) / (len(x.ye) + len(y.ye) - len(list_intersect(x.ye, y.ye))) END) + (CASE WHEN x.ve IS NULL OR y.ve IS NULL OR len(x.ve) + len(y.ve) = 0 THEN 0.0 ELSE len(list_intersect(x.ve, y.ve)) / (len(x.ve) + len(y.ve) - len(list_intersect(x.ve, y.ve))) END)) / 4, 9) AS score
       FROM fa x, fb y)
SELECT left_id, right_id, max(score) AS score FROM sc WHERE score >= 0.85 GROUP BY ALL

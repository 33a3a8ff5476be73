-- Saved candidate pairs scored 1 when authors, title and venue lengths all agree.
WITH cands AS (
  SELECT DISTINCT left_id, right_id FROM matched_pairs
  WHERE right_id IS NOT NULL
    AND left_id IN (SELECT paper_id FROM papers_a)
    AND right_id IN (SELECT paper_id FROM papers_b)),
fa AS (SELECT paper_id, length(authors) AS la, length(title) AS lt, length(venue) AS lv FROM papers_a),
fb AS (SELECT paper_id, length(authors) AS la, length(title) AS lt, length(venue) AS lv FROM papers_b)
SELECT c.left_id, c.right_id,
       max(CASE WHEN x.la = y.la AND x.lt = y.lt AND x.lv = y.lv THEN 1.0 ELSE 0.0 END) AS score
FROM cands c JOIN fa x ON x.paper_id = c.left_id JOIN fb y ON y.paper_id = c.right_id
GROUP BY ALL

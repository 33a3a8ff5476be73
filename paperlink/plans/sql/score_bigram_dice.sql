-- Saved candidate pairs scored by Dice of title bigram sets.
WITH cands AS (
  SELECT DISTINCT left_id, right_id FROM matched_pairs
  WHERE right_id IS NOT NULL
    AND left_id IN (SELECT paper_id FROM papers_a)
    AND right_id IN (SELECT paper_id FROM papers_b)),
fa AS (SELECT paper_id, list_distinct(list_transform(range(1, length(title)), lambda i: substr(lower(title), i, 2))) AS f_title FROM papers_a),
fb AS (SELECT paper_id, list_distinct(list_transform(range(1, length(title)), lambda i: substr(lower(title), i, 2))) AS f_title FROM papers_b)
SELECT c.left_id, c.right_id, max((CASE WHEN x.f_title IS NULL OR y.f_title IS NULL OR len(x.f_title) + len(y.f_title) = 0 THEN 0.0 ELSE 2 * len(list_intersect(x.f_title, y.f_title)) / (len(x.f_title) + len(y.f_title)) END)) AS score
FROM cands c JOIN fa x ON x.paper_id = c.left_id JOIN fb y ON y.paper_id = c.right_id
GROUP BY ALL

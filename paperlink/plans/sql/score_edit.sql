-- Saved candidate pairs scored by character edit similarity of lower-cased titles.
WITH cands AS (
  SELECT DISTINCT left_id, right_id FROM matched_pairs
  WHERE right_id IS NOT NULL
    AND left_id IN (SELECT paper_id FROM papers_a)
    AND right_id IN (SELECT paper_id FROM papers_b)),
fa AS (SELECT paper_id, lower(title) AS f_title FROM papers_a),
fb AS (SELECT paper_id, lower(title) AS f_title FROM papers_b)
SELECT c.left_id, c.right_id, max((CASE WHEN x.f_title IS NULL OR y.f_title IS NULL OR length(x.f_title) + length(y.f_title) = 0 THEN 0.0 ELSE 1.0 - levenshtein(array_to_string(list_transform(regexp_extract_all(x.f_title, '(?s).'), lambda e: chr(32 + list_position(list_distinct(list_concat(regexp_extract_all(x.f_title, '(?s).'), regexp_extract_all(y.f_title, '(?s).'))), e))), ''), array_to_string(list_transform(regexp_extract_all(y.f_title, '(?s).'), lambda e: chr(32 + list_position(list_distinct(list_concat(regexp_extract_all(x.f_title, '(?s).'), regexp_extract_all(y.f_title, '(?s).'))), e))), '')) / (length(x.f_title) + length(y.f_title)) END)) AS score
FROM cands c JOIN fa x ON x.paper_id = c.left_id JOIN fb y ON y.paper_id = c.right_id
GROUP BY ALL

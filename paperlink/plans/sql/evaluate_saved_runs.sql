-- Quality of each saved run's distinct pairs against the saved 0.7 Jaccard baseline run.
WITH p AS (SELECT DISTINCT run, left_id, right_id FROM matched_pairs WHERE right_id IS NOT NULL),
b AS (SELECT left_id, right_id FROM p WHERE run = 'baseline_jaccard_070'),
c AS (SELECT p.run, count(*) AS m, count(b.left_id) AS tp
      FROM p LEFT JOIN b ON p.left_id = b.left_id AND p.right_id = b.right_id GROUP BY p.run),
q AS (SELECT run, tp, m - tp AS fp, (SELECT count(*) FROM b) - tp AS fn FROM c),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM q)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f_measure FROM r

-- Saved title-initials pairs absent, in either orientation, from the saved baseline run.
WITH p AS (SELECT * FROM matched_pairs WHERE right_id IS NOT NULL),
x AS (SELECT DISTINCT left_id, right_id FROM p WHERE run = 'title_initials'),
y AS (SELECT left_id, right_id FROM p WHERE run = 'baseline_jaccard_070')
SELECT left_id, right_id FROM x
WHERE NOT EXISTS (SELECT 1 FROM y WHERE (y.left_id = x.left_id AND y.right_id = x.right_id)
                                     OR (y.left_id = x.right_id AND y.right_id = x.left_id))

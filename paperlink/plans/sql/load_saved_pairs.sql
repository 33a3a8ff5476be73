-- Status of every saved pair line: null_id, swapped, unknown_id, ok or repeat.
WITH ia AS (SELECT DISTINCT paper_id FROM papers_a), ib AS (SELECT DISTINCT paper_id FROM papers_b),
s AS (
  SELECT pair_row, run, left_id, right_id,
    CASE WHEN right_id IS NULL THEN 'null_id'
         WHEN left_id IN (SELECT paper_id FROM ib) AND right_id IN (SELECT paper_id FROM ia) THEN 'swapped'
         WHEN left_id NOT IN (SELECT paper_id FROM ia) OR right_id NOT IN (SELECT paper_id FROM ib) THEN 'unknown_id'
         ELSE 'ok' END AS status
  FROM matched_pairs)
SELECT pair_row, run, left_id, right_id,
       CASE WHEN status = 'ok' AND pair_row <> min(pair_row) OVER (PARTITION BY run, left_id, right_id, status)
            THEN 'repeat' ELSE status END AS status
FROM s

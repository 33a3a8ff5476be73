-- Pairs of A and B records whose stored titles have the same MD5 digest.
SELECT DISTINCT a.paper_id AS left_id, b.paper_id AS right_id, 1.0::DOUBLE AS score
FROM papers_a a JOIN papers_b b ON md5(a.title) = md5(b.title)

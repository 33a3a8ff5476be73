-- Pairs whose authors, title and venue have equal character lengths.
WITH ka AS (SELECT paper_id, length(authors) || '_' || length(title) || '_' || length(venue) AS k FROM papers_a),
     kb AS (SELECT paper_id, length(authors) || '_' || length(title) || '_' || length(venue) AS k FROM papers_b)
SELECT DISTINCT ka.paper_id AS left_id, kb.paper_id AS right_id, 1.0::DOUBLE AS score
FROM ka JOIN kb ON ka.k = kb.k

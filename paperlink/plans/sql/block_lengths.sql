-- Lengths of authors, title and venue joined by '_'.
SELECT DISTINCT catalog, paper_id, length(authors) || '_' || length(title) || '_' || length(venue) AS block_key
FROM (SELECT 'a' AS catalog, * FROM papers_a UNION ALL SELECT 'b' AS catalog, * FROM papers_b) r WHERE authors IS NOT NULL AND title IS NOT NULL AND venue IS NOT NULL

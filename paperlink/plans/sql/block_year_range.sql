-- Catalog records in one-year bins [e, e+1) for e in 1995..2004, labeled by e.
SELECT DISTINCT catalog, paper_id, CAST(year AS VARCHAR) AS block_key
FROM (SELECT 'a' AS catalog, * FROM papers_a UNION ALL SELECT 'b' AS catalog, * FROM papers_b) r WHERE year >= 1995 AND year < 2005

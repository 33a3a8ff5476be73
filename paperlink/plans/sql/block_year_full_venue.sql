-- Year bin label, '-', and the whole venue.
SELECT DISTINCT catalog, paper_id, CAST(year AS VARCHAR) || '-' || venue AS block_key
FROM (SELECT 'a' AS catalog, * FROM papers_a UNION ALL SELECT 'b' AS catalog, * FROM papers_b) r WHERE year >= 1995 AND year < 2005 AND venue IS NOT NULL

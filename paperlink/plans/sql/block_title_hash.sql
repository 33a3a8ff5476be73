-- MD5 of the stored title.
SELECT DISTINCT catalog, paper_id, md5(title) AS block_key FROM (SELECT 'a' AS catalog, * FROM papers_a UNION ALL SELECT 'b' AS catalog, * FROM papers_b) r WHERE title IS NOT NULL

-- Year bin crossed with each publisher keyword contained in the venue.
SELECT DISTINCT catalog, paper_id, CAST(year AS VARCHAR) AS year_label, kw AS keyword
FROM (SELECT 'a' AS catalog, * FROM papers_a UNION ALL SELECT 'b' AS catalog, * FROM papers_b) r, (SELECT unnest(['sigmod', 'vldb']) AS kw) kws
WHERE year >= 1995 AND year < 2005 AND contains(venue, kw)

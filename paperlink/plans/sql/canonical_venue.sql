SELECT c.catalog, c.paper_id, c.venue,
    (SELECT r.label FROM venue_rules r
     WHERE c.venue IS NOT NULL AND (r.keyword IS NULL OR contains(c.venue, r.keyword))
     ORDER BY r.rule_no LIMIT 1) AS canonical
FROM (SELECT 'a' AS catalog, paper_id, venue FROM papers_a
      UNION ALL SELECT 'b' AS catalog, paper_id, venue FROM papers_b) c

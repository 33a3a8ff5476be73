SELECT title AS paper_title, authors AS author_names, CAST(year AS VARCHAR) AS year,
    venue AS publication_venue, paper_id AS "index"
FROM papers_a

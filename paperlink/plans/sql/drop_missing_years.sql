WITH marked AS (
    SELECT line_id, source, file, line, regexp_full_match(line, '[\t\n\x0b\f\r\x1c-\x1f\x85\pZ]*') AS blank
    FROM tagged_lines
), opened AS (
    SELECT *, max(CASE WHEN blank THEN line_id END) OVER (
        PARTITION BY source, file ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS opened_after
    FROM marked
), fields AS (
    SELECT source, file, coalesce(opened_after, -1) AS rec, line_id,
        CASE WHEN starts_with(line, '#*') THEN 'title'
             WHEN starts_with(line, '#@') THEN 'authors'
             WHEN starts_with(line, '#t') THEN 'year'
             WHEN starts_with(line, '#c') THEN 'venue'
             WHEN starts_with(line, '#index') THEN 'paper_index' END AS field,
        regexp_replace(
            CASE WHEN starts_with(line, '#index') THEN substr(line, 7) ELSE substr(line, 3) END,
            '^[\t\n\x0b\f\r\x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS v
    FROM opened
    WHERE NOT blank
), records AS (
    SELECT min(line_id) AS first_line_id, source, file,
        arg_max(v, line_id) FILTER (WHERE field = 'title') AS title,
        arg_max(v, line_id) FILTER (WHERE field = 'authors') AS authors,
        arg_max(v, line_id) FILTER (WHERE field = 'year') AS year,
        arg_max(v, line_id) FILTER (WHERE field = 'venue') AS venue,
        arg_max(v, line_id) FILTER (WHERE field = 'paper_index') AS paper_index
    FROM fields
    GROUP BY source, file, rec
    HAVING count(field) > 0
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(year, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND NOT isinf(TRY_CAST(year AS DOUBLE)) AND NOT isnan(TRY_CAST(year AS DOUBLE))
                   THEN TRY_CAST(year AS DOUBLE) END AS year_value
    FROM records
)
SELECT first_line_id, source, year_value FROM parsed WHERE year_value IS NOT NULL

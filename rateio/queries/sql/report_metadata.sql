-- The last period and map code printed below each accepted header.
-- uses: sheet_lines
SELECT report_id,
       arg_max(value, row_no) FILTER (row_no > header_row AND regexp_matches(lower(first_cell), '^per[ií]odo'))
           AS period_text,
       arg_max(value, row_no) FILTER (row_no > header_row AND regexp_matches(lower(first_cell), '^c[oó]digo/mapa'))
           AS map_code,
       min(cutoff_row) AS cutoff_row
FROM (SELECT *, trim(first_cell[strpos(first_cell, ':') + 1:], :white_space) AS value FROM sheet_lines
      WHERE is_accepted)
GROUP BY report_id

-- Every written amount beside its value.
-- uses: sheet_lines
SELECT amount_cell AS raw_text,
       CASE WHEN bare = '' THEN 'missing' WHEN stated_amount IS NULL THEN 'invalid' ELSE 'parsed' END AS outcome,
       amount, count(*) AS n_records
FROM sheet_lines WHERE kind = 'record' GROUP BY ALL

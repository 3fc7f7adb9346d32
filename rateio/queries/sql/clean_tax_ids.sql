-- Every written tax ID beside its digits.
-- uses: sheet_lines
SELECT tax_id_cell AS raw_text, tax_id, length(digits) AS n_digits, count(*) AS n_records
FROM sheet_lines WHERE kind = 'record' GROUP BY ALL

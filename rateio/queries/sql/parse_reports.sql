-- The clean employee records.
-- uses: sheet_lines
SELECT report_id, row_no, name, tax_id, post, amount FROM sheet_lines WHERE kind = 'record'

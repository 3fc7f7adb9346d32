-- The rows in and below a footer that look like payments.
-- uses: sheet_lines
SELECT l.report_id, l.row_no, l.name, l.tax_id, l.post, l.amount, l.cutoff_row, c.first_cell AS cutoff_text
FROM sheet_lines l JOIN sheet_lines c ON c.report_id = l.report_id AND c.row_no = l.cutoff_row
WHERE l.kind IN ('footer', 'after_footer') AND l.digits != '' AND l.amount_cell != ''

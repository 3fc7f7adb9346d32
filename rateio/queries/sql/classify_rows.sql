-- The kind of every sheet row.
-- uses: sheet_lines
SELECT report_id, row_no, kind FROM sheet_lines

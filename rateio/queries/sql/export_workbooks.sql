-- The rows of every workbook as a file holds them.
-- uses: preview_exports
SELECT report_id, contract, line_no, sheet_title, if(line_no = 0, texts[:-2], texts) AS texts, amount
FROM preview_exports JOIN export_names USING (report_id, contract)

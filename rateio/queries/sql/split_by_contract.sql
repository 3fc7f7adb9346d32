-- The records numbered within their report and contract.
-- uses: assigned_records
SELECT report_id, row_no, contract, row_number() OVER (PARTITION BY report_id, contract ORDER BY row_no) AS line_no,
       name, tax_id, post, amount
FROM assigned_records

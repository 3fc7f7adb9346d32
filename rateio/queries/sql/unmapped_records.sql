-- The records without a contract.
-- uses: assigned_records
SELECT report_id, row_no, name, tax_id, post, amount FROM assigned_records WHERE contract = 'SEM_CONTRATO'

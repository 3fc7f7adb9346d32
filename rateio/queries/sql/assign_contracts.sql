-- Every record with its contract.
-- uses: assigned_records
SELECT report_id, row_no, name, tax_id, post, amount, contract, contract != 'SEM_CONTRATO' AS is_mapped
FROM assigned_records

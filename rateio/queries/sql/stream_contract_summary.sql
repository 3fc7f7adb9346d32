-- The contract totals per report once all rows have arrived.
-- uses: contract_summary
SELECT report_id, contract, n_records, total_amount FROM contract_summary

-- The contracts of each report, in order.
-- uses: contract_summary
SELECT report_id, contract, sort_no, contract != 'SEM_CONTRATO' AS is_mapped FROM contract_summary

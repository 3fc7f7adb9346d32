-- What is paid per branch and month.
-- uses: ledger
SELECT report_id, row_no, branch_id, benefit_month, name, tax_id, post, amount, contract FROM ledger

-- The people with several payments in a month.
-- uses: ledger
SELECT benefit_month, tax_id, count(*) AS n_records, count(DISTINCT branch_id) AS n_branches,
       list(DISTINCT contract ORDER BY contract) AS contracts, sum(amount) AS total_amount,
       sum(amount) - max(amount) AS excess_amount
FROM ledger WHERE tax_id != '' AND amount > 0 GROUP BY ALL HAVING n_records > 1

-- The monthly totals per contract once all uploads have arrived.
-- uses: ledger
SELECT benefit_month, contract, count(DISTINCT branch_id) AS n_branches, count(*) AS n_records,
       sum(amount) AS total_amount
FROM ledger GROUP BY ALL

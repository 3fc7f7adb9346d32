-- Cost and head count at four levels.
-- uses: ledger
SELECT CASE grouping(benefit_month, contract, branch_id) WHEN 0 THEN 'branch' WHEN 1 THEN 'contract' WHEN 3 THEN 'month'
            ELSE 'all' END AS level_name,
       benefit_month, contract, branch_id, count(*) AS n_records,
       count(DISTINCT tax_id) FILTER (tax_id != '') AS n_people, sum(amount) AS total_amount
FROM ledger GROUP BY ROLLUP (benefit_month, contract, branch_id) HAVING n_records > 0

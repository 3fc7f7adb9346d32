-- The three costliest posts of each contract and year.
-- uses: ledger
SELECT contract, benefit_year,
       row_number() OVER (PARTITION BY contract, benefit_year ORDER BY sum(amount) DESC, post_key) AS rank_no,
       post_key, count(DISTINCT tax_id) FILTER (tax_id != '') AS n_people, sum(amount) AS total_amount,
       sum(sum(amount)) OVER (PARTITION BY contract, benefit_year) AS contract_amount
FROM ledger GROUP BY contract, benefit_year, post_key QUALIFY rank_no <= 3

-- What each person received in each year.
-- uses: ledger
SELECT tax_id, benefit_year, coalesce(last(name ORDER BY benefit_month, report_id, row_no) FILTER (name != ''), '')
    AS name,
       count(DISTINCT benefit_month) AS n_months, list(DISTINCT contract ORDER BY contract) AS contracts,
       sum(amount) AS total_amount
FROM ledger WHERE tax_id != '' GROUP BY tax_id, benefit_year

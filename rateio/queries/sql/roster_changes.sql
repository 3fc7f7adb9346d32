-- Each contract's roster against that of the calendar month before.
-- uses: ledger
WITH rosters AS (SELECT DISTINCT contract, benefit_month, tax_id, true AS is_on FROM ledger WHERE tax_id != '')
SELECT contract, benefit_month, count(is_on) AS n_people, count(*) FILTER (is_on AND was_on) AS n_stayed,
       count(*) FILTER (was_on IS NULL) AS n_joined, count(*) FILTER (is_on IS NULL) AS n_left
FROM rosters
FULL JOIN (SELECT contract, (benefit_month + INTERVAL 1 MONTH)::DATE AS benefit_month, tax_id, true AS was_on
           FROM rosters)
USING (contract, benefit_month, tax_id)
WHERE benefit_month <= (SELECT max(benefit_month) FROM ledger) GROUP BY ALL

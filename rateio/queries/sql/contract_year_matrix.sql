-- Yearly cost with a column per month.
-- uses: ledger
SELECT * FROM (
    SELECT * FROM (SELECT contract, benefit_year, strftime(benefit_month, 'm%m') AS label, amount FROM ledger)
    PIVOT (sum(amount) FOR label IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11',
                                     'm12'))
) JOIN (SELECT contract, benefit_year, sum(amount) AS total_amount FROM ledger GROUP BY ALL)
USING (contract, benefit_year)

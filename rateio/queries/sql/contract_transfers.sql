-- The changes of main contract between consecutive months.
-- uses: ledger
WITH main AS (
    SELECT tax_id, benefit_month, contract, sum(amount) AS money FROM ledger WHERE tax_id != ''
    GROUP BY tax_id, benefit_month, contract
    QUALIFY row_number() OVER (PARTITION BY tax_id, benefit_month ORDER BY money DESC, contract) = 1
)
SELECT b.benefit_month, a.contract AS from_contract, b.contract AS to_contract, count(*) AS n_people,
       sum(b.money) AS moved_amount
FROM main a JOIN main b ON a.tax_id = b.tax_id AND a.benefit_month + INTERVAL 1 MONTH = b.benefit_month
WHERE a.contract != b.contract GROUP BY ALL

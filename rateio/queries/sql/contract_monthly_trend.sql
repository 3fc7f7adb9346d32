-- Each contract's cost in every month of its life.
-- uses: ledger
WITH calendar AS (
    SELECT contract, unnest(generate_series(min(benefit_month), max(benefit_month), INTERVAL 1 MONTH))::DATE
        AS benefit_month
    FROM ledger GROUP BY contract
), months AS (
    SELECT contract, benefit_month, count(amount) AS n_records, coalesce(sum(amount), 0) AS total_amount
    FROM calendar LEFT JOIN ledger USING (contract, benefit_month) GROUP BY ALL
)
SELECT *, total_amount - lag(total_amount) OVER (PARTITION BY contract ORDER BY benefit_month) AS change_amount,
       sum(total_amount) OVER (PARTITION BY contract, year(benefit_month) ORDER BY benefit_month) AS year_to_date,
       total_amount / nullif(sum(total_amount) OVER (PARTITION BY benefit_month), 0) AS month_share
FROM months

-- The records far from the lower median of their contract and month.
-- uses: ledger
SELECT report_id, row_no, contract, benefit_month, tax_id, amount, median_amount,
       if(amount > 2 * median_amount, 'high', 'low') AS direction
FROM ledger JOIN (
    SELECT contract, benefit_month, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM ledger GROUP BY ALL HAVING count(*) >= 5
) USING (contract, benefit_month)
WHERE median_amount > 0 AND (amount > 2 * median_amount OR 4 * amount < median_amount)

-- The current mapping's keys that the last three months do not use.
-- uses: ledger
WITH recent AS (
    SELECT * FROM current_lookup WHERE post_key IN (
        SELECT post_key FROM ledger WHERE benefit_month >= (SELECT max(benefit_month) - INTERVAL 2 MONTH FROM ledger))
)
SELECT post_key, contract, (SELECT max(benefit_month) FROM ledger l WHERE l.post_key = k.post_key) AS last_used_month,
       contract IN (SELECT contract FROM recent) AS contract_in_use
FROM current_lookup k ANTI JOIN recent USING (post_key)

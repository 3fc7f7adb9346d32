-- The contracts connected by a shared post, by transitive closure.
-- uses: ledger, usable_defaults
WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT DISTINCT post_key, contract FROM load_mapping JOIN usable_defaults USING (mapping_id)
    WHERE contract != 'SEM_CONTRATO'
), reach(origin, reached) AS (
    SELECT contract, contract FROM holdings
    UNION SELECT origin, b.contract FROM reach JOIN holdings a ON a.contract = reached JOIN holdings b USING (post_key)
)
SELECT origin AS contract, min(reached) AS family_name, count(*) AS family_size,
       origin IN (SELECT contract FROM current_lookup) AS is_current, coalesce(sum(money), 0) AS family_amount
FROM reach LEFT JOIN (SELECT contract AS reached, sum(amount) AS money FROM ledger GROUP BY ALL) USING (reached)
GROUP BY origin

-- The contracts of each report that gain or lose records between the previous mapping and the current one.
-- uses: assigned_records, usable_defaults
WITH old_lookup AS (
    SELECT post_key, contract AS old_contract FROM load_mapping JOIN usable_defaults USING (mapping_id)
    WHERE version_no = (SELECT max(version_no) - 1 FROM usable_defaults)
), moves AS (
    SELECT report_id, amount, coalesce(old_contract, 'SEM_CONTRATO') AS was, contract AS becomes
    FROM assigned_records LEFT JOIN old_lookup USING (post_key)
), earlier AS (
    SELECT report_id, was AS contract, count(*) FILTER (was != becomes) AS lost FROM moves GROUP BY ALL
), later AS (
    SELECT report_id, becomes AS contract, count(*) FILTER (was != becomes) AS gained, count(*) AS held,
           sum(amount) AS money
    FROM moves GROUP BY ALL
)
SELECT report_id, contract, CASE WHEN lost IS NULL THEN 'created' WHEN gained IS NULL THEN 'removed'
                                 ELSE 'rewritten' END AS outcome,
       coalesce(gained, 0) AS n_in, coalesce(lost, 0) AS n_out, coalesce(held, 0) AS n_records,
       coalesce(money, 0) AS total_amount
FROM earlier FULL JOIN later USING (report_id, contract) WHERE gained > 0 OR lost > 0

-- The totals per contract under the newest usable default mapping.
-- uses: keyed_records, load_mapping, usable_defaults
SELECT coalesce(contract, 'SEM_CONTRATO') AS contract, mapping_id, count(DISTINCT report_id) AS n_reports,
       count(*) AS n_records, sum(amount) AS total_amount
FROM (SELECT *, (SELECT arg_max(mapping_id, version_no) FROM usable_defaults) AS mapping_id FROM keyed_records)
LEFT JOIN load_mapping USING (mapping_id, post_key)
WHERE mapping_id IS NOT NULL GROUP BY ALL

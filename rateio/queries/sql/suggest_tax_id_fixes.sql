-- For each refused tax ID in a branch, the valid one most often written for that name there.
-- uses: keyed_records, counted_uploads, invalid_tax_ids
WITH sightings AS (
    SELECT branch_id, name_key, tax_id, reason, count(*) AS n_records, sum(amount) AS total_amount
    FROM keyed_records JOIN counted_uploads USING (report_id) LEFT JOIN invalid_tax_ids USING (tax_id)
    GROUP BY ALL
)
SELECT bad.*, first(good.tax_id ORDER BY good.n_records DESC, good.tax_id) AS suggested_tax_id,
       count(good.tax_id) AS n_candidates
FROM sightings bad
LEFT JOIN sightings good ON good.reason IS NULL AND good.branch_id = bad.branch_id AND good.name_key = bad.name_key
    AND bad.name_key != ''
WHERE bad.reason IS NOT NULL GROUP BY ALL

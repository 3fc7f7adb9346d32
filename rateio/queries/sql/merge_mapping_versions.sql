-- The state of every post after all usable default versions.
-- uses: post_timeline
SELECT post_key, arg_max(contract, version_no) FILTER (contract IS NOT NULL) AS contract,
       arg_max(contract IS NOT NULL, version_no) AS is_active,
       arg_min(mapping_id, version_no) AS first_mapping_id, arg_max(mapping_id, version_no) AS changed_mapping_id,
       count(*) AS n_changes
FROM post_timeline WHERE is_change GROUP BY post_key

-- The lookup of the newest default mapping.
-- uses: load_mapping, current_version
SELECT post_key, contract FROM load_mapping JOIN current_version USING (mapping_id)

-- The newest version of the default mapping.
SELECT mapping_id FROM mapping_versions WHERE origin = 'repository' ORDER BY saved_at DESC, mapping_id DESC LIMIT 1

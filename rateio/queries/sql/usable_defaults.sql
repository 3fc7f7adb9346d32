-- The usable versions of the default mapping, numbered in order.
-- uses: mapping_headers
SELECT mapping_id, saved_at, row_number() OVER (ORDER BY saved_at, mapping_id) AS version_no
FROM mapping_versions JOIN mapping_headers USING (mapping_id) WHERE origin = 'repository'

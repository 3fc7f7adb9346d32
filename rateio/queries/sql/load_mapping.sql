-- The first complete entry of each post in each version.
-- uses: scan_mapping_sheet
SELECT mapping_id, post_key, contract, row_no FROM scan_mapping_sheet
WHERE post_key != '' AND contract IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY mapping_id, post_key)

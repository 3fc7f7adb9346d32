-- The mapping lines that the lookups leave out.
-- uses: load_mapping
SELECT mapping_id, e.row_no, post_key, e.contract,
       CASE WHEN post_key = '' THEN 'no_post' WHEN e.contract IS NULL THEN 'no_contract'
            WHEN e.contract = l.contract THEN 'repeat' ELSE 'conflict' END AS reason,
       l.row_no AS winning_row_no, l.contract AS winning_contract
FROM (SELECT * FROM scan_mapping_sheet ANTI JOIN load_mapping USING (mapping_id, row_no)) e
LEFT JOIN load_mapping l USING (mapping_id, post_key)

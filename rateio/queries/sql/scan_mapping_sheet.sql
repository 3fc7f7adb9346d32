-- Every line below a usable mapping header.
-- uses: mapping_headers, cell_keys
SELECT mapping_id, row_no, cells[post_place] AS post,
       trim(nullif(cells[contract_place], ''), :white_space) AS contract, text_key AS post_key
FROM mapping_rows JOIN mapping_headers USING (mapping_id)
JOIN cell_keys ON spelling = trim(coalesce(cells[post_place], ''), :white_space)
WHERE row_no > 0

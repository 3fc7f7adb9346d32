-- The records whose post is not that of their section.
-- uses: assigned_records
WITH sections AS (
    SELECT report_id, row_no AS section_row, spelling AS section_post, text_key,
           coalesce(contract, 'SEM_CONTRATO') AS section_contract
    FROM sheet_lines JOIN cell_keys ON spelling = trim(name_cell[strpos(name_cell, ':') + 1:], :white_space)
    LEFT JOIN current_lookup ON post_key = text_key
    WHERE kind = 'separator'
)
SELECT r.report_id, row_no, post, amount, contract, section_row, section_post, section_contract
FROM assigned_records r ASOF JOIN sections s ON r.report_id = s.report_id AND row_no > section_row
WHERE post_key != text_key

-- Each report's header row and column positions.
-- uses: cell_keys
WITH top_cells AS (
    SELECT report_id, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) - 1 AS place
    FROM report_rows WHERE row_no BETWEEN 0 AND 14
), headers AS (
    SELECT report_id, row_no AS header_row,
           min(place) FILTER (text_key = 'NOME') AS name_idx,
           min(place) FILTER (text_key = 'CPF') AS tax_id_idx,
           coalesce(min(place) FILTER (text_key = 'POSTO TRABALHO'), min(place) FILTER (text_key = 'POSTO DE TRABALHO'),
                    min(place) FILTER (text_key = 'POSTO')) AS post_idx,
           min(place) FILTER (text_key = 'LOTE') AS batch_idx,
           min(place) FILTER (text_key = 'VALOR') AS amount_idx
    FROM top_cells JOIN cell_keys ON spelling = trim(cell, :white_space)
    GROUP BY report_id, row_no
    HAVING name_idx IS NOT NULL AND tax_id_idx IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY report_id)
)
SELECT *,
       list_where(['name', 'tax_id', 'post', 'amount'],
                  [name_idx IS NULL, tax_id_idx IS NULL, post_idx IS NULL, amount_idx IS NULL]) AS missing_fields,
       post_idx IS NOT NULL AND amount_idx IS NOT NULL AS is_accepted
FROM (SELECT DISTINCT report_id FROM report_rows) LEFT JOIN headers USING (report_id)

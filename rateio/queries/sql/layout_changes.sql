-- The uploads whose column positions differ from those of the branch's upload before.
-- uses: report_layouts, uploads
WITH series AS (
    SELECT report_id, branch_id, is_accepted, [name_idx, tax_id_idx, post_idx, batch_idx, amount_idx] AS places,
           row_number() OVER (PARTITION BY branch_id ORDER BY uploaded_at, report_id) AS turn
    FROM uploads JOIN report_layouts USING (report_id)
)
SELECT b.report_id, b.branch_id, a.report_id AS previous_report_id,
       list_where(['name', 'tax_id', 'post', 'batch', 'amount'],
                  [a.places[i] IS DISTINCT FROM b.places[i] FOR i IN range(1, 6)]) AS changed_fields,
       a.is_accepted AS was_accepted, b.is_accepted
FROM series a JOIN series b ON a.branch_id = b.branch_id AND a.turn + 1 = b.turn
WHERE len(changed_fields) > 0

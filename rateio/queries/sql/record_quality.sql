-- Each report's records counted by fault.
-- uses: sheet_lines
SELECT report_id, count(*) AS n_records, count(*) FILTER (name = '') AS n_no_name,
       count(*) FILTER (tax_id = '') AS n_no_tax_id, count(*) FILTER (post = '') AS n_no_post,
       count(*) FILTER (stated_amount IS NULL) AS n_bad_amount, count(*) FILTER (amount < 0) AS n_negative,
       count(*) FILTER (is_leftover) AS n_leftovers,
       count(*) FILTER ('' NOT IN (name, tax_id, post) AND stated_amount >= 0 AND NOT is_leftover) AS n_clean
FROM sheet_lines
JOIN (SELECT spelling AS name, text_key = 'NOME' OR text_key LIKE 'SUBTOTAL%' AS is_leftover FROM cell_keys)
USING (name)
WHERE kind = 'record' GROUP BY report_id

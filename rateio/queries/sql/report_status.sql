-- Whether each report can be exported.
-- uses: export_records
WITH figures AS (
    SELECT report_id, count(row_no) AS n_records, count(*) FILTER (is_withheld) AS n_withheld,
           coalesce(sum(amount) FILTER (is_withheld), 0) AS withheld_amount
    FROM (SELECT report_id FROM report_rows UNION SELECT report_id FROM uploads) LEFT JOIN export_records
    USING (report_id)
    GROUP BY report_id
), oversized AS (
    SELECT DISTINCT report_id, true AS is_oversized
    FROM export_records WHERE NOT is_withheld GROUP BY report_id, contract HAVING count(*) > 1048574
)
SELECT report_id,
       CASE WHEN NOT coalesce(is_accepted, false) THEN 'bad_layout' WHEN n_records = 0 THEN 'no_records'
            WHEN n_withheld = n_records THEN 'nothing_to_export'
            WHEN is_oversized THEN 'too_large' ELSE 'ok' END AS status,
       n_records, n_withheld, withheld_amount,
       CASE WHEN is_accepted IS NULL THEN 'the sheet has no rows'
            WHEN header_row IS NULL THEN 'no header within the first 15 rows'
            WHEN status = 'bad_layout' THEN 'the header has no column for: ' || array_to_string(missing_fields, ', ')
            WHEN status = 'no_records' THEN 'no employee lines between the header and the footer'
            WHEN status = 'nothing_to_export' THEN 'no post has a contract, and unmapped records are left out'
            WHEN status = 'too_large' THEN 'a contract has more than the 1048574 records a sheet holds' END AS detail
FROM figures LEFT JOIN report_layouts USING (report_id) LEFT JOIN oversized USING (report_id)

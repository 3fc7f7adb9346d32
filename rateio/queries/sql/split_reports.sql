-- The entries of every archive.
-- uses: report_status, export_names
SELECT report_id, contract, archive_name, row_number() OVER (PARTITION BY report_id ORDER BY contract) AS entry_no,
       entry_name, count(*) AS n_records, sum(amount) AS total_amount
FROM export_records JOIN export_names USING (report_id, contract) JOIN report_status USING (report_id)
WHERE status = 'ok' AND NOT is_withheld
GROUP BY report_id, contract, archive_name, entry_name

-- The alerts for unmapped posts once all uploads have arrived.
-- uses: assigned_records, uploads
SELECT post_key, first(report_id ORDER BY uploaded_at, report_id) AS first_report_id, min(uploaded_at) AS first_seen_at,
       count(DISTINCT report_id) AS n_reports, count(*) AS n_records, sum(amount) AS total_amount
FROM assigned_records JOIN uploads USING (report_id) WHERE contract = 'SEM_CONTRATO' GROUP BY post_key

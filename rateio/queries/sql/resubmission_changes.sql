-- Per tax ID, the differences between a report and the one that it replaces.
-- uses: parse_reports, uploads
WITH pairs AS (
    SELECT report_id, lag(report_id) OVER (PARTITION BY branch_id, benefit_month ORDER BY uploaded_at, report_id)
        AS previous_report_id
    FROM uploads SEMI JOIN parse_reports USING (report_id) QUALIFY previous_report_id IS NOT NULL
), people AS (
    SELECT report_id AS source, tax_id, count(*) AS n, sum(amount) AS money FROM parse_reports GROUP BY ALL
)
SELECT report_id, tax_id, previous_report_id,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       coalesce(a.n, 0) AS old_records, coalesce(b.n, 0) AS new_records,
       coalesce(a.money, 0) AS old_amount, coalesce(b.money, 0) AS new_amount
FROM (SELECT * FROM pairs JOIN people ON source = previous_report_id) a
FULL JOIN (SELECT * FROM pairs JOIN people ON source = report_id) b USING (report_id, previous_report_id, tax_id)
WHERE old_records != new_records OR old_amount != new_amount

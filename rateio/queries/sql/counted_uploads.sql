-- The latest upload with records of each branch and benefit month.
-- uses: uploads, parse_reports
SELECT report_id, branch_id, benefit_month FROM uploads SEMI JOIN parse_reports USING (report_id)
QUALIFY row_number() OVER (PARTITION BY branch_id, benefit_month ORDER BY uploaded_at DESC, report_id DESC) = 1

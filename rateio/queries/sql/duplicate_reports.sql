-- The reports whose sorted records equal those of another.
-- uses: parse_reports
SELECT report_id, min(report_id) OVER same AS group_report_id, count(*) OVER same AS n_copies, n_records, total_amount
FROM (SELECT report_id, list_sort(list([name, tax_id, post, amount::VARCHAR])) AS content,
             count(*) AS n_records, sum(amount) AS total_amount
      FROM parse_reports GROUP BY report_id)
WINDOW same AS (PARTITION BY content)
QUALIFY n_copies > 1

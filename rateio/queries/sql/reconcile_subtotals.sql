-- Each subtotal against the records since the boundary above it.
-- uses: parse_reports
WITH subtotals AS (
    SELECT report_id, row_no, amount, lag(row_no) OVER (PARTITION BY report_id ORDER BY row_no) AS opened_at
    FROM sheet_lines WHERE kind IN ('header', 'separator', 'subtotal') QUALIFY kind = 'subtotal'
)
SELECT s.report_id, s.row_no, s.amount AS printed_amount, count(r.row_no) AS n_records,
       coalesce(sum(r.amount), 0) AS computed_amount, printed_amount - computed_amount AS difference,
       abs(difference) < 0.005 AS is_balanced
FROM subtotals s LEFT JOIN parse_reports r ON r.report_id = s.report_id AND r.row_no BETWEEN s.opened_at AND s.row_no
GROUP BY s.report_id, s.row_no, s.amount

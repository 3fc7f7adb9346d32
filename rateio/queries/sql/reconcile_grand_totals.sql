-- Each printed grand total against the report's records.
-- uses: sheet_lines
SELECT report_id, arg_min(amount, row_no) FILTER (is_total) AS printed_amount,
       coalesce(sum(amount) FILTER (kind = 'record'), 0) AS computed_amount,
       coalesce(sum(amount) FILTER (kind = 'subtotal'), 0) AS subtotal_amount,
       printed_amount - computed_amount AS difference,
       CASE WHEN printed_amount IS NULL THEN 'no_total' WHEN abs(difference) < 0.005 THEN 'balanced'
            ELSE 'differs' END AS verdict
FROM sheet_lines WHERE is_accepted GROUP BY report_id

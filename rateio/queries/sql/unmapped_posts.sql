-- Each report's posts without a contract, by spelling.
-- uses: unmapped_records
SELECT report_id, post, row_number() OVER (PARTITION BY report_id ORDER BY post) AS sort_no,
       count(*) AS n_records, sum(amount) AS total_amount
FROM unmapped_records GROUP BY report_id, post

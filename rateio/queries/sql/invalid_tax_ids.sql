-- The tax IDs that fail a test, and the first test that they fail.
-- uses: parse_reports
WITH ids AS (
    SELECT tax_id, [unicode(digit) - 48 FOR digit IN string_split(tax_id, '')] AS d,
           count(*) AS n_records, count(DISTINCT report_id) AS n_reports, sum(amount) AS total_amount
    FROM parse_reports GROUP BY tax_id
)
SELECT tax_id,
       CASE WHEN tax_id = '' THEN 'missing'
            WHEN NOT regexp_full_match(tax_id, '[0-9]{11}') THEN 'shape'
            WHEN list_unique(d) = 1 THEN 'repeated_digit'
            WHEN 10 * list_sum([d[i] * (11 - i) FOR i IN range(1, 10)]) % 11 % 10 != d[10]
              OR 10 * list_sum([d[i] * (12 - i) FOR i IN range(1, 11)]) % 11 % 10 != d[11] THEN 'check_digit' END
                  AS reason,
       n_records, n_reports, total_amount
FROM ids WHERE reason IS NOT NULL

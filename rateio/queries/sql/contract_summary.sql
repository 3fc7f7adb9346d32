-- Records and money per report and contract, with the money as text rounded half to even.
-- uses: assigned_records
WITH totals AS (
    SELECT report_id, contract, count(*) AS n_records, sum(amount) AS total_amount,
           replace(abs(total_amount)::VARCHAR, '.', '')::HUGEINT AS millionths,
           (millionths + 4999 + millionths // 10000 % 2) // 10000 AS cents
    FROM assigned_records GROUP BY report_id, contract
)
SELECT report_id, contract, row_number() OVER (PARTITION BY report_id ORDER BY contract) AS sort_no, n_records,
       total_amount,
       'R$ ' || if(total_amount < 0, '-', '') || replace(format('{:,}', cents // 100), ',', '.')
             || ',' || lpad((cents % 100)::VARCHAR, 2, '0') AS total_text
FROM totals

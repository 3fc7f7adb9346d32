-- Every pair of reports whose payments have a Jaccard similarity of 0.8 or more, by exhaustive comparison.
-- uses: parse_reports
WITH payments AS (
    SELECT *, count(*) OVER (PARTITION BY report_id) AS n
    FROM (SELECT DISTINCT report_id, tax_id, amount FROM parse_reports WHERE tax_id != '')
)
SELECT a.report_id AS report_id_a, b.report_id AS report_id_b, count(*) AS n_shared,
       n_shared / (a.n + b.n - n_shared) AS similarity
FROM payments a JOIN payments b USING (tax_id, amount) WHERE a.report_id < b.report_id
GROUP BY a.report_id, b.report_id, a.n, b.n HAVING 5 * n_shared >= 4 * (a.n + b.n - n_shared)

-- The months in a branch's span that no upload with records covers.
-- uses: counted_uploads
WITH expected AS (
    SELECT branch_id, unnest(generate_series(min(benefit_month), max(benefit_month), INTERVAL 1 MONTH))::DATE
        AS benefit_month
    FROM uploads GROUP BY branch_id
)
SELECT branch_id, benefit_month,
       (SELECT count(*) FROM uploads u WHERE u.branch_id = e.branch_id AND u.benefit_month = e.benefit_month)
           AS n_uploads,
       (SELECT max(c.benefit_month) FROM counted_uploads c
        WHERE c.branch_id = e.branch_id AND c.benefit_month < e.benefit_month) AS last_covered_month
FROM expected e ANTI JOIN counted_uploads USING (branch_id, benefit_month)

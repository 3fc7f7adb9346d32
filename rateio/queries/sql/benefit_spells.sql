-- Each person's runs of consecutive paid months.
-- uses: counted_uploads
WITH months AS (
    SELECT tax_id, benefit_month, sum(amount) AS money,
           date_diff('month', lag(benefit_month) OVER (PARTITION BY tax_id ORDER BY benefit_month), benefit_month) - 1
               AS gap
    FROM parse_reports JOIN counted_uploads USING (report_id) WHERE tax_id != '' AND amount > 0
    GROUP BY tax_id, benefit_month
)
SELECT tax_id, min(benefit_month) AS first_month, max(benefit_month) AS last_month, count(*) AS n_months,
       sum(money) AS total_amount, first(gap ORDER BY benefit_month) AS gap_months
FROM (SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY tax_id ORDER BY benefit_month) AS spell FROM months)
GROUP BY tax_id, spell

-- The unmapped posts of the ledger, ranked by money.
-- uses: ledger, usable_defaults
SELECT post_key,
       CASE WHEN post_key = '' THEN 'blank'
            WHEN post_key IN (SELECT post_key FROM scan_mapping_sheet JOIN current_version USING (mapping_id))
                THEN 'listed'
            WHEN post_key IN (SELECT post_key FROM load_mapping JOIN usable_defaults USING (mapping_id)) THEN 'dropped'
            ELSE 'unknown' END AS cause,
       count(*) AS n_records, count(DISTINCT branch_id) AS n_branches, sum(amount) AS total_amount,
       min(benefit_month) AS first_month, max(benefit_month) AS last_month,
       row_number() OVER (ORDER BY sum(amount) DESC, post_key) AS priority_no
FROM ledger WHERE contract = 'SEM_CONTRATO' GROUP BY post_key

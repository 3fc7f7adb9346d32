-- The headline figures of each report.
-- uses: assign_contracts, report_metadata
SELECT report_id, count(*) AS n_records, sum(amount) AS total_amount,
       count(DISTINCT contract) FILTER (is_mapped) AS n_contracts,
       count(*) FILTER (NOT is_mapped) AS n_unmapped,
       count(DISTINCT post) FILTER (NOT is_mapped) AS n_unmapped_posts,
       (SELECT count(*) FROM current_lookup) AS mapping_size, period_text
FROM assign_contracts JOIN report_metadata USING (report_id) GROUP BY report_id, period_text

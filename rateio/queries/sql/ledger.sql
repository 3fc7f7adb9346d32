-- The assigned records of the uploads that count.
-- uses: assigned_records, counted_uploads
SELECT *, year(benefit_month) AS benefit_year FROM assigned_records JOIN counted_uploads USING (report_id)

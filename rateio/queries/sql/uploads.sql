-- One row per upload, with its default and its actual benefit month.
SELECT DISTINCT *,
       (date_trunc('month', uploaded_at) + INTERVAL 1 MONTH)::DATE AS default_month,
       make_date(if(ref_year BETWEEN 2020 AND 2099, ref_year, year(default_month)),
                 if(ref_month BETWEEN 1 AND 12, ref_month, month(default_month)), 1) AS benefit_month
FROM report_uploads

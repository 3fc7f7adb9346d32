-- The printed period of each uploaded report against its benefit month.
-- uses: report_metadata, uploads
WITH dated AS (
    SELECT *, [if(piece LIKE '%/0000', NULL, try_strptime(piece, '%d/%m/%Y')::DATE)
               FOR piece IN regexp_extract_all(period_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')] AS dates
    FROM report_metadata JOIN uploads USING (report_id)
)
SELECT report_id, benefit_month, dates[1] AS period_start, dates[2] AS period_end,
       CASE WHEN period_start IS NULL THEN 'unknown' WHEN date_trunc('month', period_start) = benefit_month THEN 'match'
            ELSE 'mismatch' END AS verdict,
       if(uploaded_at::DATE < period_start, 0, uploaded_at::DATE - period_start) AS days_late
FROM dated

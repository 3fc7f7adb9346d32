-- Each branch's sessions once all uploads have arrived.
-- uses: uploads
WITH pauses AS (
    SELECT *, uploaded_at - lag(uploaded_at) OVER (PARTITION BY branch_id ORDER BY uploaded_at, report_id) AS pause
    FROM uploads
)
SELECT branch_id, min(uploaded_at) AS started_at, max(uploaded_at) AS ended_at, count(*) AS n_uploads,
       last(report_id ORDER BY uploaded_at, report_id) AS last_report_id
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
          OVER (PARTITION BY branch_id ORDER BY uploaded_at, report_id) AS turn
      FROM pauses)
GROUP BY branch_id, turn

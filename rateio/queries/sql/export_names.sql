-- The archive, entry and sheet names of each report's contracts, for a run in January 2026.
-- uses: assigned_records, uploads
WITH named AS (
    SELECT DISTINCT report_id, contract, coalesce(strftime(benefit_month, '%m-%Y'), '02-2026') AS label,
           coalesce(nullif(trim(regexp_replace(regexp_replace(contract, '[\\/:*?"<>|]+', '_', 'g'),
                                               '[' || :white_space || ']+', ' ', 'g')), ''), 'SEM_NOME') AS safe
    FROM assigned_records LEFT JOIN uploads USING (report_id)
)
SELECT report_id, contract, 'RELATORIO VA POR CONTRATO ' || label || '.zip' AS archive_name,
       safe || '      ' || label || '.xlsx' AS plain_name,
       regexp_replace(translate(left(safe, 31), '[]', '__'), '^''|''$', '_', 'g') AS sheet_title,
       row_number() OVER (PARTITION BY report_id, lower(safe) ORDER BY contract) AS clash_no,
       if(clash_no = 1, plain_name, safe || '      ' || label || ' (' || clash_no || ').xlsx') AS entry_name
FROM named

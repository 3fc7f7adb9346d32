-- The entries of every upload's archive under the mapping that it had.
-- uses: replay_uploads
WITH totals AS (
    SELECT r.report_id, coalesce(l.contract, 'SEM_CONTRATO') AS contract, used_mapping_id,
           count(*) AS n_records, sum(amount) AS total_amount
    FROM keyed_records r JOIN replay_uploads USING (report_id)
    LEFT JOIN load_mapping l ON l.mapping_id = used_mapping_id AND l.post_key = r.post_key
    WHERE mapping_ok GROUP BY ALL
), named AS (
    SELECT totals.*, strftime(benefit_month, '%m-%Y') AS label,
           contract != 'SEM_CONTRATO' OR coalesce(include_unmapped, true) AS is_wanted,
           coalesce(nullif(trim(regexp_replace(regexp_replace(contract, '[\\/:*?"<>|]+', '_', 'g'),
                                               '[' || :white_space || ']+', ' ', 'g')), ''), 'SEM_NOME') AS safe
    FROM totals JOIN uploads USING (report_id)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY report_id, lower(safe) ORDER BY contract) AS clash_no FROM named
)
SELECT report_id, contract, used_mapping_id, 'RELATORIO VA POR CONTRATO ' || label || '.zip' AS archive_name,
       row_number() OVER (PARTITION BY report_id ORDER BY contract) AS entry_no,
       safe || '      ' || label || if(clash_no = 1, '', ' (' || clash_no || ')') || '.xlsx' AS entry_name,
       n_records, total_amount
FROM numbered WHERE is_wanted
QUALIFY max(n_records) OVER (PARTITION BY report_id) <= 1048574

-- Each upload's figures under the mapping that it had.
-- uses: assigned_records, uploads
WITH used AS (
    SELECT report_id, coalesce(u.mapping_id, (
        SELECT v.mapping_id FROM mapping_versions v WHERE origin = 'repository' AND saved_at <= uploaded_at
        ORDER BY saved_at DESC, v.mapping_id DESC LIMIT 1)) AS mapping_id
    FROM uploads u
), figures AS (
    SELECT report_id, count(r.row_no) AS n_records, count(DISTINCT nullif(l.contract, 'SEM_CONTRATO')) AS n_contracts,
           count(r.row_no) FILTER (coalesce(l.contract, 'SEM_CONTRATO') = 'SEM_CONTRATO') AS n_unmapped,
           count(r.row_no) FILTER (coalesce(l.contract, 'SEM_CONTRATO') != r.contract) AS n_changed
    FROM used JOIN mapping_headers USING (mapping_id)
    LEFT JOIN assigned_records r USING (report_id) LEFT JOIN load_mapping l USING (mapping_id, post_key)
    GROUP BY report_id
)
SELECT report_id, mapping_id AS used_mapping_id, n_records IS NOT NULL AS mapping_ok, n_records, n_contracts,
       n_unmapped, n_changed
FROM used LEFT JOIN figures USING (report_id)

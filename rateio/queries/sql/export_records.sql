-- The assigned records, with whether their upload keeps them out of the export.
-- uses: assigned_records, uploads
SELECT r.*, contract = 'SEM_CONTRATO' AND NOT coalesce(include_unmapped, true) AS is_withheld
FROM assigned_records r LEFT JOIN uploads USING (report_id)

-- The header, record and total lines of every workbook.
-- uses: split_reports
WITH books AS (SELECT *, upper(contract) = 'SEM_CONTRATO' AS shows_post FROM split_reports)
SELECT report_id, contract, 0 AS line_no, false AS is_record,
       if(shows_post, ['NOME', 'CPF', 'POSTO', 'VALOR'], ['NOME', 'CPF', 'VALOR']) AS texts, NULL AS amount
FROM books
UNION ALL
SELECT report_id, contract, row_number() OVER (PARTITION BY report_id, contract ORDER BY row_no), true,
       if(shows_post, [name, tax_id, post], [name, tax_id]), amount
FROM books JOIN assigned_records USING (report_id, contract)
UNION ALL
SELECT report_id, contract, n_records + 1, false, if(shows_post, ['', '', 'TOTAL'], ['', 'TOTAL']), total_amount
FROM books

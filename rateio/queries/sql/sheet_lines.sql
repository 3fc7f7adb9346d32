-- Every sheet row with its kind, its cells by field, and those cells cleaned.
-- uses: report_layouts
WITH picked AS (
    SELECT report_id, row_no, is_accepted, header_row,
           coalesce(cells[1], '') AS first_cell,
           coalesce(cells[name_idx + 1], '') AS name_cell,
           coalesce(cells[tax_id_idx + 1], '') AS tax_id_cell,
           coalesce(cells[post_idx + 1], '') AS post_cell,
           lower(coalesce(cells[batch_idx + 1], '')) AS batch,
           coalesce(cells[amount_idx + 1], '') AS amount_cell
    FROM report_rows JOIN report_layouts USING (report_id)
), marked AS (
    SELECT *,
           row_no > header_row AND regexp_matches(batch, 'total[/ ]geral') AS is_total,
           is_total OR row_no > header_row AND regexp_matches(
               lower(first_cell), '^(per[ií]odo|c[oó]digo/mapa|empresa:|relat[oó]rio de va|data/hora)') AS is_footer,
           regexp_replace(tax_id_cell, '\P{Nd}', '', 'g') AS digits,
           trim(replace(replace(amount_cell, 'R$', ''), ' ', ''), :white_space) AS bare,
           if(contains(bare, ','), replace(replace(bare, '.', ''), ',', '.'), bare) AS number,
           if(regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
              if(abs(try_cast(number AS DOUBLE)) < 1e-7, 0, try_cast(number AS DECIMAL(24, 6))), NULL) AS stated_amount
    FROM picked
), cut AS (
    SELECT *, min(row_no) FILTER (is_footer) OVER (PARTITION BY report_id) AS cutoff_row FROM marked
)
SELECT *,
       CASE WHEN NOT is_accepted THEN 'rejected'
            WHEN row_no < header_row THEN 'title'
            WHEN row_no = header_row THEN 'header'
            WHEN is_footer THEN 'footer'
            WHEN row_no > cutoff_row THEN 'after_footer'
            WHEN lower(trim(name_cell, :white_space)) LIKE 'posto de trabalho%' THEN 'separator'
            WHEN contains(batch, 'subtotal') THEN 'subtotal'
            WHEN name_cell = '' AND tax_id_cell = '' THEN 'blank'
            ELSE 'record' END AS kind,
       trim(name_cell, :white_space) AS name,
       if(length(digits) BETWEEN 1 AND 10, lpad(digits, 11, '0'), digits) AS tax_id,
       trim(post_cell, :white_space) AS post,
       coalesce(stated_amount, 0) AS amount
FROM cut

-- The month that each upload pays for, with its labels.
-- uses: uploads
SELECT report_id, benefit_month, strftime(benefit_month, '%m-%Y') AS month_label,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho',
        'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(benefit_month)] AS month_name,
       benefit_month = default_month AS is_default,
       coalesce(ref_month NOT BETWEEN 1 AND 12 OR ref_year NOT BETWEEN 2020 AND 2099, false) AS has_bad_setting
FROM uploads

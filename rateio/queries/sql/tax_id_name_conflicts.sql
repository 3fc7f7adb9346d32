-- The tax IDs with several names.
-- uses: keyed_records
SELECT tax_id, count(*) AS n_names, sum(n)::BIGINT AS n_records,
       list(name_key ORDER BY n DESC, name_key)[1] AS usual_name,
       list(name_key ORDER BY n DESC, name_key)[2] AS second_name,
       (sum(n) - max(n))::BIGINT AS n_other
FROM (SELECT tax_id, name_key, count(*) AS n FROM keyed_records WHERE '' NOT IN (tax_id, name_key) GROUP BY ALL)
GROUP BY tax_id HAVING n_names > 1

-- The nearest registered key of each unknown post, by exhaustive comparison.
-- uses: keyed_records, current_lookup
WITH strangers AS (
    SELECT post_key, count(*) AS n_records FROM keyed_records ANTI JOIN current_lookup USING (post_key)
    WHERE post_key != '' GROUP BY post_key
)
SELECT s.post_key, n_records, k.post_key AS suggested_key, contract AS suggested_contract,
       levenshtein(s.post_key, k.post_key) AS distance,
       count(k.post_key) OVER (PARTITION BY s.post_key, distance) AS n_tied
FROM strangers s LEFT JOIN current_lookup k ON levenshtein(s.post_key, k.post_key) <= 3
QUALIFY row_number() OVER (PARTITION BY s.post_key ORDER BY distance, k.post_key) = 1

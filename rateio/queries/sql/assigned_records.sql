-- The records with their keys and their contract under the current mapping.
-- uses: keyed_records, current_lookup
SELECT r.*, coalesce(contract, 'SEM_CONTRATO') AS contract FROM keyed_records r LEFT JOIN current_lookup
USING (post_key)

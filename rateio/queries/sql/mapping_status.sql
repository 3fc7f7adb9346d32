-- Whether each saved mapping is usable, and its size.
-- uses: load_mapping, current_version
SELECT mapping_id,
       CASE WHEN mapping_id NOT IN (SELECT mapping_id FROM mapping_rows) THEN 'empty'
            WHEN mapping_id NOT IN (SELECT mapping_id FROM mapping_headers) THEN 'missing_columns'
            ELSE 'ok' END AS status,
       (SELECT count(*) FROM mapping_rows r WHERE r.mapping_id = m.mapping_id AND row_no > 0) AS n_rows,
       (SELECT count(*) FROM load_mapping l WHERE l.mapping_id = m.mapping_id) AS n_keys,
       (SELECT count(DISTINCT contract) FROM load_mapping l WHERE l.mapping_id = m.mapping_id) AS n_contracts,
       mapping_id IN (SELECT mapping_id FROM current_version) AS is_current
FROM (SELECT mapping_id FROM mapping_rows UNION SELECT mapping_id FROM mapping_versions) m

-- The contract of every registered post in every usable default version, null where it is absent.
-- uses: usable_defaults, load_mapping
WITH steps AS (
    SELECT DISTINCT post_key, unnest((SELECT list(version_no) FROM usable_defaults)) AS version_no
    FROM load_mapping JOIN usable_defaults USING (mapping_id)
)
SELECT post_key, version_no, mapping_id, saved_at, contract,
       contract IS DISTINCT FROM lag(contract) OVER (PARTITION BY post_key ORDER BY version_no) AS is_change
FROM steps JOIN usable_defaults USING (version_no) LEFT JOIN load_mapping USING (mapping_id, post_key)

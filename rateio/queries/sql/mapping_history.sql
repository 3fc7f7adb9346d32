-- The runs of versions in which a post kept one contract.
-- uses: post_timeline
SELECT post_key, mapping_id AS from_mapping_id, contract, saved_at AS valid_from, lead(saved_at) OVER later AS valid_to,
       CASE WHEN lead(contract) OVER later IS NOT NULL THEN 'moved'
            WHEN valid_to IS NOT NULL THEN 'dropped' END AS ended_by
FROM post_timeline WHERE is_change
WINDOW later AS (PARTITION BY post_key ORDER BY version_no)
QUALIFY contract IS NOT NULL

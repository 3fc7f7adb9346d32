-- The lines of the next mapping: the current entries, and a proposal for every other post in use.
-- uses: suggest_post_matches, usable_defaults
WITH current AS (
    SELECT l.post_key, trim(post, :white_space) AS post, l.contract, 'current' AS source
    FROM load_mapping l JOIN current_version USING (mapping_id) JOIN scan_mapping_sheet USING (mapping_id, row_no)
), usual AS (
    SELECT post_key, post FROM keyed_records GROUP BY post_key, post
    QUALIFY row_number() OVER (PARTITION BY post_key ORDER BY count(*) DESC, post) = 1
), past AS (
    SELECT post_key, arg_max(contract, version_no) AS contract
    FROM load_mapping JOIN usable_defaults USING (mapping_id) GROUP BY post_key
), proposed AS (
    SELECT post_key, post, coalesce(past.contract, if(n_tied = 1, suggested_contract, NULL)) AS contract,
           CASE WHEN past.contract IS NOT NULL THEN 'history' WHEN n_tied = 1 THEN 'spelling' ELSE 'open' END AS source
    FROM suggest_post_matches JOIN usual USING (post_key) LEFT JOIN past USING (post_key)
)
SELECT post_key, row_number() OVER (ORDER BY post_key) AS line_no, post, contract, source
FROM (FROM current UNION ALL FROM proposed)

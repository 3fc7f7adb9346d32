-- The tax IDs connected by a shared name in a branch, by transitive closure.
-- uses: keyed_records, counted_uploads
WITH RECURSIVE sightings AS (
    SELECT tax_id, branch_id, name_key, count(*) AS n FROM keyed_records JOIN counted_uploads USING (report_id)
    WHERE tax_id != repeat(tax_id[1], length(tax_id)) GROUP BY ALL
), people AS (
    SELECT tax_id, sum(n)::BIGINT AS n FROM sightings GROUP BY tax_id
), links AS MATERIALIZED (
    SELECT a.tax_id AS one, b.tax_id AS other FROM sightings a JOIN sightings b USING (branch_id, name_key)
    WHERE name_key != ''
), reach(origin, reached) AS (
    SELECT tax_id, tax_id FROM people UNION SELECT origin, other FROM reach JOIN links ON one = reached
)
SELECT origin AS tax_id, first(reached ORDER BY n DESC, reached) AS main_tax_id, count(*) AS group_size,
       max(n) FILTER (reached = origin) AS n_records
FROM reach JOIN people ON tax_id = reached GROUP BY origin

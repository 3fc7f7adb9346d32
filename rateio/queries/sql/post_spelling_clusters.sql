-- The posts connected by single edits, by exhaustive comparison and transitive closure.
-- uses: keyed_records, current_lookup
WITH RECURSIVE posts AS (
    SELECT post_key, count(*) AS n_records, post_key IN (SELECT post_key FROM current_lookup) AS is_registered
    FROM keyed_records WHERE post_key != '' GROUP BY post_key
), links AS MATERIALIZED (
    SELECT a.post_key AS one, b.post_key AS other FROM posts a JOIN posts b
    ON length(a.post_key) BETWEEN length(b.post_key) - 1 AND length(b.post_key) + 1
    WHERE levenshtein(a.post_key, b.post_key) = 1 AND NOT (a.is_registered AND b.is_registered)
), reach(origin, reached) AS (
    SELECT post_key, post_key FROM posts UNION SELECT origin, other FROM reach JOIN links ON one = reached
)
SELECT origin AS post_key, first(reached ORDER BY n_records DESC, reached) AS cluster_key, count(*) AS cluster_size,
       count(*) FILTER (is_registered) AS n_registered, max(n_records) FILTER (reached = origin) AS n_records
FROM reach JOIN posts ON post_key = reached GROUP BY origin

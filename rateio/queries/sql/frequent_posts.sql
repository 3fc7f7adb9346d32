-- The posts with at least 0.5% of all records.
-- uses: keyed_records
SELECT post_key, count(*) AS approx_records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM keyed_records GROUP BY post_key QUALIFY 200 * approx_records >= total_records

-- The match key of every trimmed text that a sheet holds, whole or after its first colon.
WITH texts AS (
    SELECT DISTINCT coalesce(unnest(cells), '') AS text
    FROM (SELECT cells FROM report_rows UNION ALL SELECT cells FROM mapping_rows UNION ALL SELECT [''])
), spellings AS (
    SELECT trim(text, :white_space) AS spelling FROM texts
    UNION SELECT trim(text[strpos(text, ':') + 1:], :white_space) FROM texts
), letters AS (
    SELECT spelling, unnest(string_split(spelling, '')) AS letter,
           generate_subscripts(string_split(spelling, ''), 1) AS place
    FROM spellings
), folded AS (
    SELECT spelling, string_agg(if(unicode(letter) < 128, letter, coalesce(fold, '')), '' ORDER BY place) AS text
    FROM letters LEFT JOIN (VALUES :ascii_folds) AS folds(letter, fold) USING (letter)
    GROUP BY spelling
)
SELECT spelling, upper(regexp_replace(text, '[\t-\r\x1c-\x20]+', ' ', 'g')) AS text_key FROM folded

-- The key of every spelling of a name or post.
-- uses: sheet_lines, cell_keys
SELECT field, raw_text, text_key, count(*) AS n_records
FROM (SELECT unnest(['name', 'post']) AS field, unnest([name_cell, post_cell]) AS raw_text FROM sheet_lines
      WHERE kind = 'record')
JOIN cell_keys ON spelling = trim(raw_text, :white_space)
GROUP BY ALL

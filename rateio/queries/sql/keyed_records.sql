-- The records with the match keys of their post and name.
-- uses: parse_reports, cell_keys
SELECT r.*, p.text_key AS post_key, n.text_key AS name_key
FROM parse_reports r JOIN cell_keys p ON p.spelling = r.post JOIN cell_keys n ON n.spelling = r.name

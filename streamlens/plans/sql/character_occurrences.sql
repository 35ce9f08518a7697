-- One row per code point of every corpus line, 1-based.
SELECT line_id, (generate_subscripts(chars, 1))::INTEGER AS position, unnest(chars) AS "character"
FROM (SELECT line_id, string_split(text, '') AS chars FROM corpus_lines WHERE text <> '')

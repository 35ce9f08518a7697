-- One row per code point of every message line, 1-based.
SELECT line_id, (generate_subscripts(chars, 1))::INTEGER AS position, unnest(chars) AS value
FROM (SELECT line_id, string_split(line, '') AS chars FROM greeting_lines WHERE line <> '')

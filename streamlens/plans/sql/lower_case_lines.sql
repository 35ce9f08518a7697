-- Every message line lower-cased with full Unicode rules.
SELECT line_id, lower(replace(line, 'İ', 'i' || chr(775))) AS line FROM greeting_lines

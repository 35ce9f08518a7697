-- Lower-cased message lines that start with 'hello'.
SELECT line_id, line FROM (SELECT line_id, lower(replace(line, 'İ', 'i' || chr(775))) AS line FROM greeting_lines)
WHERE starts_with(line, 'hello')

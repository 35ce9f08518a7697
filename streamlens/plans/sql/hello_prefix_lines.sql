-- Raw message lines starting with 'hello', case-sensitive.
SELECT line_id, line FROM greeting_lines WHERE starts_with(line, 'hello')

-- Message lines after a text round trip: a line break inside a line splits it.
SELECT unnest(regexp_split_to_array(line, '\r\n|\r|\n')) AS line FROM greeting_lines

-- Each distinct corpus letter with the letter it is counted as.
SELECT DISTINCT c AS letter, CASE WHEN c = 'ß' THEN c ELSE upper(c) END AS upper_letter
FROM (SELECT unnest(regexp_extract_all(text, '\p{L}')) AS c FROM corpus_lines)
WHERE unicode(c) <= 65535

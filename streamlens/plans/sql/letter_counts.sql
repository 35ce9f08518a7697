-- Case-insensitive letter histogram of the corpus (simple upper-case mapping;
-- DuckDB maps 'ß' to 'ẞ', which the simple mapping does not).
WITH letters AS (
  SELECT c FROM (SELECT unnest(regexp_extract_all(text, '\p{L}')) AS c FROM corpus_lines)
  WHERE unicode(c) <= 65535
)
SELECT CASE WHEN c = 'ß' THEN c ELSE upper(c) END AS letter, count(*)::BIGINT AS "count"
FROM letters GROUP BY 1

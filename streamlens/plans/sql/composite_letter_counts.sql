-- The letter count of each of two text sources, side by side.
WITH texts AS (
  SELECT 'corpus_lines' AS source, text FROM corpus_lines
  UNION ALL SELECT 'greeting_lines', line FROM greeting_lines
), letters AS (
  SELECT source, c FROM (SELECT source, unnest(regexp_extract_all(text, '\p{L}')) AS c FROM texts)
  WHERE unicode(c) <= 65535
)
SELECT source, CASE WHEN c = 'ß' THEN c ELSE upper(c) END AS letter, count(*)::BIGINT AS "count"
FROM letters GROUP BY 1, 2

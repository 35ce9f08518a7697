-- Letter histogram per declared language (null language is its own group).
WITH letters AS (
  SELECT lang, c FROM (SELECT lang, unnest(regexp_extract_all(text, '\p{L}')) AS c FROM corpus_lines)
  WHERE unicode(c) <= 65535
)
SELECT lang, CASE WHEN c = 'ß' THEN c ELSE upper(c) END AS letter, count(*)::BIGINT AS "count"
FROM letters GROUP BY 1, 2

-- Letter histogram per document.
WITH letters AS (
  SELECT doc_id, c FROM (SELECT doc_id, unnest(regexp_extract_all(text, '\p{L}')) AS c FROM corpus_lines)
  WHERE unicode(c) <= 65535
)
SELECT doc_id, CASE WHEN c = 'ß' THEN c ELSE upper(c) END AS letter, count(*)::BIGINT AS "count"
FROM letters GROUP BY 1, 2

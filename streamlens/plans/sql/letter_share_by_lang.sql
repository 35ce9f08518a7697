-- Each letter's share of all letters of its language.
WITH letters AS (
  SELECT lang, c FROM (SELECT lang, unnest(regexp_extract_all(text, '\p{L}')) AS c FROM corpus_lines)
  WHERE unicode(c) <= 65535
), counts AS (
  SELECT lang, CASE WHEN c = 'ß' THEN c ELSE upper(c) END AS letter, count(*)::BIGINT AS "count"
  FROM letters GROUP BY 1, 2
)
SELECT lang, letter, "count", ("count" / sum("count") OVER (PARTITION BY lang))::DOUBLE AS share
FROM counts

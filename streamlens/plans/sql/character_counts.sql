-- Every code point of the corpus, as written.
SELECT c AS "character", count(*)::BIGINT AS "count"
FROM (SELECT unnest(string_split(text, '')) AS c FROM corpus_lines WHERE text <> '')
GROUP BY 1

-- Families of location spellings equal after NFC, trimming blanks and tabs, and lower-casing.
WITH counts AS (
  SELECT location, count(*)::BIGINT AS "count" FROM readings WHERE location IS NOT NULL GROUP BY 1
), keyed AS (
  SELECT lower(regexp_replace(nfc_normalize(location), '^[ \t]+|[ \t]+$', '', 'g')) AS key, location, "count"
  FROM counts
), families AS (
  SELECT key, location, "count",
         (count(*) OVER (PARTITION BY key))::INTEGER AS variants,
         first(location ORDER BY "count" DESC, location) OVER (PARTITION BY key) AS preferred
  FROM keyed
)
SELECT key, location, "count", variants, preferred FROM families WHERE variants > 1

-- Good weather lines as typed measurements (ASCII digits only).
WITH stripped AS (
  SELECT *, regexp_replace(line, ',+$', '') AS s FROM weather_lines
), fields AS (
  SELECT *, contains(s, ',') AS has_two, split_part(s, ',', 1) AS f1, split_part(s, ',', 2) AS f2
  FROM stripped
), parsed AS (
  SELECT *,
         CASE WHEN NOT has_two THEN 'missing_field'
              WHEN NOT regexp_full_match(f2, '[+-]?[0-9]+') THEN 'not_integer'
              WHEN length(ltrim(ltrim(f2, '+-'), '0')) > 10
                   OR TRY_CAST(f2 AS BIGINT) NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
         END AS reason
  FROM fields
), good AS (
  SELECT *, f1 AS location, TRY_CAST(f2 AS BIGINT)::INTEGER AS temperature FROM parsed WHERE reason IS NULL
)
SELECT line_id, location, temperature FROM good

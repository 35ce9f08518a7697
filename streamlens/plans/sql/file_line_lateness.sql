-- Parsed lines of watched weather files labelled against the watermark of their file's arrival.
WITH arrivals AS (
  SELECT file_path, arrived_at, min(modified_at) AS modified_at, count(*)::BIGINT AS lines
  FROM weather_lines
  WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'weather-input-[^/]*\.txt')
  GROUP BY 1, 2
), first_arrivals AS (
  SELECT file_path, arrived_at, modified_at, lines FROM arrivals
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrived_at) = 1
), stripped AS (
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
), watched AS (
  SELECT g.line_id, g.file_path, g.location, g.temperature, g.modified_at AS event_time,
         epoch_us(g.arrived_at) // 1000000 AS batch,
         time_bucket(INTERVAL '10 seconds', g.modified_at) AS window_start
  FROM good g JOIN first_arrivals f USING (file_path, arrived_at)
), per_batch AS (
  SELECT batch, max(event_time) AS mx FROM watched GROUP BY batch
), marks AS (
  SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM per_batch
), labelled AS (
  SELECT w.*, m.watermark,
         CASE WHEN m.watermark IS NULL OR m.watermark < w.window_start + INTERVAL '10 seconds' THEN 'on_time'
              WHEN m.watermark < w.window_start + INTERVAL '30 seconds' THEN 'late'
              ELSE 'dropped' END AS status
  FROM watched w JOIN marks m USING (batch)
)
SELECT line_id, file_path, event_time, watermark, status FROM labelled

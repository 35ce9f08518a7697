-- Late and dropped readings, incomplete results and late panes for several allowed latenesses.
WITH usable AS (
  SELECT location, event_time, epoch_us(arrival_time) // 1000000 AS batch,
         time_bucket(INTERVAL '10 seconds', event_time) AS window_start
  FROM readings WHERE location IS NOT NULL AND temperature IS NOT NULL AND event_time IS NOT NULL
), per_batch AS (
  SELECT batch, max(event_time) AS mx FROM usable GROUP BY batch
), marks AS (
  SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM per_batch
), behind AS (
  SELECT u.*, m.watermark FROM usable u JOIN marks m USING (batch)
  WHERE m.watermark >= u.window_start + INTERVAL '10 seconds'
), options AS (SELECT unnest([0, 10, 20, 30, 60, 300, 3600])::BIGINT AS lateness_seconds
), judged AS (
  SELECT o.lateness_seconds, b.location, b.window_start, b.batch,
         b.watermark < b.window_start + to_seconds(10 + o.lateness_seconds) AS late
  FROM options o CROSS JOIN behind b
)
SELECT o.lateness_seconds, count(*) FILTER (WHERE late)::BIGINT AS late, count(*) FILTER (WHERE NOT late)::BIGINT AS dropped,
       count(DISTINCT (location, window_start)) FILTER (WHERE NOT late)::BIGINT AS incomplete_results,
       count(DISTINCT (location, window_start, batch)) FILTER (WHERE late)::BIGINT AS late_panes
FROM options o LEFT JOIN judged j USING (lateness_seconds) GROUP BY 1

-- Readings a 10 s windowed stream with 20 s lateness discards.
WITH usable AS (
  SELECT *, epoch_us(arrival_time) // 1000000 AS batch,
         time_bucket(INTERVAL '10 seconds', event_time) AS window_start
  FROM readings WHERE location IS NOT NULL AND temperature IS NOT NULL AND event_time IS NOT NULL
), per_batch AS (
  SELECT batch, max(event_time) AS mx FROM usable GROUP BY batch
), marks AS (
  SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM per_batch
), labelled AS (
  SELECT u.*, m.watermark,
         CASE WHEN m.watermark IS NULL OR m.watermark < u.window_start + INTERVAL '10 seconds' THEN 'on_time'
              WHEN m.watermark < u.window_start + INTERVAL '30 seconds' THEN 'late'
              ELSE 'dropped' END AS status
  FROM usable u JOIN marks m USING (batch)
)
SELECT reading_id, location, temperature, event_time, arrival_time, watermark FROM labelled
WHERE status = 'dropped'

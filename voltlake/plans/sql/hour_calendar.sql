-- Hour dimension over the stored price range.
WITH present AS (
  SELECT DISTINCT to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour FROM prices
), span AS (
  SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM present
)
SELECT s.hour,
       timezone('Europe/Helsinki', s.hour) AS local_time,
       CAST(timezone('Europe/Helsinki', s.hour) AS DATE) AS local_date,
       CAST(date_diff('hour', timezone('UTC', s.hour), timezone('Europe/Helsinki', s.hour)) AS INTEGER) AS utc_offset_hours,
       s.hour IN (SELECT hour FROM present) AS has_price
FROM span s

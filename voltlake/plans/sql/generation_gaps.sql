-- Hours without an interval of a known series, between its first and last hour.
WITH labelled AS (
  SELECT CASE dataset_id WHEN 75 THEN 'wind_production'
                         WHEN 193 THEN 'total_consumption'
                         WHEN 245 THEN 'wind_forecast' END AS series,
         to_timestamp(floor(epoch(start_time) / 3600) * 3600) AS hour
  FROM generation WHERE dataset_id IN (75, 193, 245)
), present AS (
  SELECT DISTINCT series, hour FROM labelled
), span AS (
  SELECT series, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
  FROM labelled GROUP BY series
)
SELECT s.series, s.hour FROM span s
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.series = s.series AND p.hour = s.hour)

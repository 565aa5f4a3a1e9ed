-- Hourly wind speed weighted by station wind capacity.
WITH wide AS (
  SELECT station_id, time,
         max(parameter_value) FILTER (WHERE parameter_name = 'WS_PT1H_AVG') AS wind_speed_ms
  FROM weather GROUP BY station_id, time
), station_hour AS (
  SELECT station_id, to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour, avg(wind_speed_ms) AS speed
  FROM wide GROUP BY 1, 2
)
SELECT h.hour,
       sum(s.wind_capacity_mw * h.speed) / sum(s.wind_capacity_mw) AS wind_speed_ms,
       sum(s.wind_capacity_mw) AS capacity_mw,
       count(*) AS stations
FROM station_hour h JOIN stations s ON s.station_id = h.station_id
WHERE h.speed IS NOT NULL AND s.wind_capacity_mw > 0
GROUP BY h.hour

-- Mean of four measures per station and UTC hour, over the station's pivoted instants.
WITH wide AS (
  SELECT station_id, time,
         max(parameter_value) FILTER (WHERE parameter_name = 'TA_PT1H_AVG') AS temp_c,
         max(parameter_value) FILTER (WHERE parameter_name = 'WS_PT1H_AVG') AS wind_speed_ms,
         max(parameter_value) FILTER (WHERE parameter_name = 'WS_PT1H_MAX') AS wind_gust_ms,
         max(parameter_value) FILTER (WHERE parameter_name = 'WD_PT1H_AVG') AS wind_direction_deg
  FROM weather GROUP BY station_id, time
)
SELECT station_id,
       to_timestamp(floor(epoch(time) / 3600) * 3600) AS observed_hour,
       avg(temp_c) AS temp_c, avg(wind_speed_ms) AS wind_speed_ms,
       avg(wind_gust_ms) AS wind_gust_ms, avg(wind_direction_deg) AS wind_direction_deg
FROM wide
GROUP BY 1, 2

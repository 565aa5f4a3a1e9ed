-- Silver weather: four parameters pivoted wide per station and instant.
SELECT station_id,
       time AS observed_at,
       timezone('Europe/Helsinki', time) AS observed_at_local,
       max(parameter_value) FILTER (WHERE parameter_name = 'TA_PT1H_AVG') AS temp_c,
       max(parameter_value) FILTER (WHERE parameter_name = 'WS_PT1H_AVG') AS wind_speed_ms,
       max(parameter_value) FILTER (WHERE parameter_name = 'WS_PT1H_MAX') AS wind_gust_ms,
       max(parameter_value) FILTER (WHERE parameter_name = 'WD_PT1H_AVG') AS wind_direction_deg
FROM weather
GROUP BY station_id, time

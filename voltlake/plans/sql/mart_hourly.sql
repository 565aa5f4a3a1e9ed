-- Hourly mart: every priced UTC hour with generation and weather alongside.
WITH fact_price AS (
  SELECT to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour, avg(price) AS average_price_eur_mwh
  FROM prices GROUP BY 1
), fact_generation AS (
  SELECT CASE dataset_id WHEN 75 THEN 'wind_production'
                         WHEN 193 THEN 'total_consumption'
                         WHEN 245 THEN 'wind_forecast' END AS series,
         to_timestamp(floor(epoch(start_time) / 3600) * 3600) AS generation_hour,
         avg(value) AS average_mw
  FROM generation GROUP BY 1, 2
), generation_pivot AS (
  SELECT generation_hour AS hour,
         max(average_mw) FILTER (WHERE series = 'wind_production') AS wind_production_mw,
         max(average_mw) FILTER (WHERE series = 'total_consumption') AS total_consumption_mw,
         max(average_mw) FILTER (WHERE series = 'wind_forecast') AS wind_forecast_mw
  FROM fact_generation GROUP BY 1
), wide AS (
  SELECT station_id, time,
         max(parameter_value) FILTER (WHERE parameter_name = 'TA_PT1H_AVG') AS temp_c,
         max(parameter_value) FILTER (WHERE parameter_name = 'WS_PT1H_AVG') AS wind_speed_ms,
         max(parameter_value) FILTER (WHERE parameter_name = 'WS_PT1H_MAX') AS wind_gust_ms,
         max(parameter_value) FILTER (WHERE parameter_name = 'WD_PT1H_AVG') AS wind_direction_deg
  FROM weather GROUP BY station_id, time
), station_hour AS (
  SELECT station_id, to_timestamp(floor(epoch(time) / 3600) * 3600) AS observed_hour,
         avg(temp_c) AS temp_c, avg(wind_speed_ms) AS wind_speed_ms,
         avg(wind_gust_ms) AS wind_gust_ms, avg(wind_direction_deg) AS wind_direction_deg
  FROM wide GROUP BY 1, 2
), weather_hourly AS (
  SELECT observed_hour AS hour,
         avg(temp_c) AS temp_c, avg(wind_speed_ms) AS wind_speed_ms,
         avg(wind_gust_ms) AS wind_gust_ms, avg(wind_direction_deg) AS wind_direction_deg
  FROM station_hour GROUP BY 1
)
SELECT p.hour, p.average_price_eur_mwh,
       g.wind_production_mw, g.total_consumption_mw, g.wind_forecast_mw,
       w.temp_c, w.wind_speed_ms, w.wind_gust_ms, w.wind_direction_deg
FROM fact_price p
LEFT JOIN generation_pivot g ON g.hour = p.hour
LEFT JOIN weather_hourly w ON w.hour = p.hour

-- Hourly generation: the series means of fact_generation pivoted to one column each.
WITH fact AS (
  SELECT CASE dataset_id WHEN 75 THEN 'wind_production'
                         WHEN 193 THEN 'total_consumption'
                         WHEN 245 THEN 'wind_forecast' END AS series,
         to_timestamp(floor(epoch(start_time) / 3600) * 3600) AS generation_hour,
         avg(value) AS average_mw
  FROM generation GROUP BY 1, 2
)
SELECT generation_hour AS hour,
       max(average_mw) FILTER (WHERE series = 'wind_production') AS wind_production_mw,
       max(average_mw) FILTER (WHERE series = 'total_consumption') AS total_consumption_mw,
       max(average_mw) FILTER (WHERE series = 'wind_forecast') AS wind_forecast_mw
FROM fact
GROUP BY 1

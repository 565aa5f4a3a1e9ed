-- Pearson correlation of every pair of hourly mart measures.
WITH mart AS (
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
)
  SELECT 'average_price_eur_mwh' AS column_x, 'wind_production_mw' AS column_y, regr_count(wind_production_mw, average_price_eur_mwh) AS pairs,
         CASE WHEN regr_count(wind_production_mw, average_price_eur_mwh) >= 2 AND regr_sxx(wind_production_mw, average_price_eur_mwh) > 0 AND regr_syy(wind_production_mw, average_price_eur_mwh) > 0
              THEN regr_sxy(wind_production_mw, average_price_eur_mwh) / sqrt(regr_sxx(wind_production_mw, average_price_eur_mwh) * regr_syy(wind_production_mw, average_price_eur_mwh)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'average_price_eur_mwh' AS column_x, 'total_consumption_mw' AS column_y, regr_count(total_consumption_mw, average_price_eur_mwh) AS pairs,
         CASE WHEN regr_count(total_consumption_mw, average_price_eur_mwh) >= 2 AND regr_sxx(total_consumption_mw, average_price_eur_mwh) > 0 AND regr_syy(total_consumption_mw, average_price_eur_mwh) > 0
              THEN regr_sxy(total_consumption_mw, average_price_eur_mwh) / sqrt(regr_sxx(total_consumption_mw, average_price_eur_mwh) * regr_syy(total_consumption_mw, average_price_eur_mwh)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'average_price_eur_mwh' AS column_x, 'wind_forecast_mw' AS column_y, regr_count(wind_forecast_mw, average_price_eur_mwh) AS pairs,
         CASE WHEN regr_count(wind_forecast_mw, average_price_eur_mwh) >= 2 AND regr_sxx(wind_forecast_mw, average_price_eur_mwh) > 0 AND regr_syy(wind_forecast_mw, average_price_eur_mwh) > 0
              THEN regr_sxy(wind_forecast_mw, average_price_eur_mwh) / sqrt(regr_sxx(wind_forecast_mw, average_price_eur_mwh) * regr_syy(wind_forecast_mw, average_price_eur_mwh)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'average_price_eur_mwh' AS column_x, 'temp_c' AS column_y, regr_count(temp_c, average_price_eur_mwh) AS pairs,
         CASE WHEN regr_count(temp_c, average_price_eur_mwh) >= 2 AND regr_sxx(temp_c, average_price_eur_mwh) > 0 AND regr_syy(temp_c, average_price_eur_mwh) > 0
              THEN regr_sxy(temp_c, average_price_eur_mwh) / sqrt(regr_sxx(temp_c, average_price_eur_mwh) * regr_syy(temp_c, average_price_eur_mwh)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'average_price_eur_mwh' AS column_x, 'wind_speed_ms' AS column_y, regr_count(wind_speed_ms, average_price_eur_mwh) AS pairs,
         CASE WHEN regr_count(wind_speed_ms, average_price_eur_mwh) >= 2 AND regr_sxx(wind_speed_ms, average_price_eur_mwh) > 0 AND regr_syy(wind_speed_ms, average_price_eur_mwh) > 0
              THEN regr_sxy(wind_speed_ms, average_price_eur_mwh) / sqrt(regr_sxx(wind_speed_ms, average_price_eur_mwh) * regr_syy(wind_speed_ms, average_price_eur_mwh)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'average_price_eur_mwh' AS column_x, 'wind_gust_ms' AS column_y, regr_count(wind_gust_ms, average_price_eur_mwh) AS pairs,
         CASE WHEN regr_count(wind_gust_ms, average_price_eur_mwh) >= 2 AND regr_sxx(wind_gust_ms, average_price_eur_mwh) > 0 AND regr_syy(wind_gust_ms, average_price_eur_mwh) > 0
              THEN regr_sxy(wind_gust_ms, average_price_eur_mwh) / sqrt(regr_sxx(wind_gust_ms, average_price_eur_mwh) * regr_syy(wind_gust_ms, average_price_eur_mwh)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'average_price_eur_mwh' AS column_x, 'wind_direction_deg' AS column_y, regr_count(wind_direction_deg, average_price_eur_mwh) AS pairs,
         CASE WHEN regr_count(wind_direction_deg, average_price_eur_mwh) >= 2 AND regr_sxx(wind_direction_deg, average_price_eur_mwh) > 0 AND regr_syy(wind_direction_deg, average_price_eur_mwh) > 0
              THEN regr_sxy(wind_direction_deg, average_price_eur_mwh) / sqrt(regr_sxx(wind_direction_deg, average_price_eur_mwh) * regr_syy(wind_direction_deg, average_price_eur_mwh)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_production_mw' AS column_x, 'total_consumption_mw' AS column_y, regr_count(total_consumption_mw, wind_production_mw) AS pairs,
         CASE WHEN regr_count(total_consumption_mw, wind_production_mw) >= 2 AND regr_sxx(total_consumption_mw, wind_production_mw) > 0 AND regr_syy(total_consumption_mw, wind_production_mw) > 0
              THEN regr_sxy(total_consumption_mw, wind_production_mw) / sqrt(regr_sxx(total_consumption_mw, wind_production_mw) * regr_syy(total_consumption_mw, wind_production_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_production_mw' AS column_x, 'wind_forecast_mw' AS column_y, regr_count(wind_forecast_mw, wind_production_mw) AS pairs,
         CASE WHEN regr_count(wind_forecast_mw, wind_production_mw) >= 2 AND regr_sxx(wind_forecast_mw, wind_production_mw) > 0 AND regr_syy(wind_forecast_mw, wind_production_mw) > 0
              THEN regr_sxy(wind_forecast_mw, wind_production_mw) / sqrt(regr_sxx(wind_forecast_mw, wind_production_mw) * regr_syy(wind_forecast_mw, wind_production_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_production_mw' AS column_x, 'temp_c' AS column_y, regr_count(temp_c, wind_production_mw) AS pairs,
         CASE WHEN regr_count(temp_c, wind_production_mw) >= 2 AND regr_sxx(temp_c, wind_production_mw) > 0 AND regr_syy(temp_c, wind_production_mw) > 0
              THEN regr_sxy(temp_c, wind_production_mw) / sqrt(regr_sxx(temp_c, wind_production_mw) * regr_syy(temp_c, wind_production_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_production_mw' AS column_x, 'wind_speed_ms' AS column_y, regr_count(wind_speed_ms, wind_production_mw) AS pairs,
         CASE WHEN regr_count(wind_speed_ms, wind_production_mw) >= 2 AND regr_sxx(wind_speed_ms, wind_production_mw) > 0 AND regr_syy(wind_speed_ms, wind_production_mw) > 0
              THEN regr_sxy(wind_speed_ms, wind_production_mw) / sqrt(regr_sxx(wind_speed_ms, wind_production_mw) * regr_syy(wind_speed_ms, wind_production_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_production_mw' AS column_x, 'wind_gust_ms' AS column_y, regr_count(wind_gust_ms, wind_production_mw) AS pairs,
         CASE WHEN regr_count(wind_gust_ms, wind_production_mw) >= 2 AND regr_sxx(wind_gust_ms, wind_production_mw) > 0 AND regr_syy(wind_gust_ms, wind_production_mw) > 0
              THEN regr_sxy(wind_gust_ms, wind_production_mw) / sqrt(regr_sxx(wind_gust_ms, wind_production_mw) * regr_syy(wind_gust_ms, wind_production_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_production_mw' AS column_x, 'wind_direction_deg' AS column_y, regr_count(wind_direction_deg, wind_production_mw) AS pairs,
         CASE WHEN regr_count(wind_direction_deg, wind_production_mw) >= 2 AND regr_sxx(wind_direction_deg, wind_production_mw) > 0 AND regr_syy(wind_direction_deg, wind_production_mw) > 0
              THEN regr_sxy(wind_direction_deg, wind_production_mw) / sqrt(regr_sxx(wind_direction_deg, wind_production_mw) * regr_syy(wind_direction_deg, wind_production_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'total_consumption_mw' AS column_x, 'wind_forecast_mw' AS column_y, regr_count(wind_forecast_mw, total_consumption_mw) AS pairs,
         CASE WHEN regr_count(wind_forecast_mw, total_consumption_mw) >= 2 AND regr_sxx(wind_forecast_mw, total_consumption_mw) > 0 AND regr_syy(wind_forecast_mw, total_consumption_mw) > 0
              THEN regr_sxy(wind_forecast_mw, total_consumption_mw) / sqrt(regr_sxx(wind_forecast_mw, total_consumption_mw) * regr_syy(wind_forecast_mw, total_consumption_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'total_consumption_mw' AS column_x, 'temp_c' AS column_y, regr_count(temp_c, total_consumption_mw) AS pairs,
         CASE WHEN regr_count(temp_c, total_consumption_mw) >= 2 AND regr_sxx(temp_c, total_consumption_mw) > 0 AND regr_syy(temp_c, total_consumption_mw) > 0
              THEN regr_sxy(temp_c, total_consumption_mw) / sqrt(regr_sxx(temp_c, total_consumption_mw) * regr_syy(temp_c, total_consumption_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'total_consumption_mw' AS column_x, 'wind_speed_ms' AS column_y, regr_count(wind_speed_ms, total_consumption_mw) AS pairs,
         CASE WHEN regr_count(wind_speed_ms, total_consumption_mw) >= 2 AND regr_sxx(wind_speed_ms, total_consumption_mw) > 0 AND regr_syy(wind_speed_ms, total_consumption_mw) > 0
              THEN regr_sxy(wind_speed_ms, total_consumption_mw) / sqrt(regr_sxx(wind_speed_ms, total_consumption_mw) * regr_syy(wind_speed_ms, total_consumption_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'total_consumption_mw' AS column_x, 'wind_gust_ms' AS column_y, regr_count(wind_gust_ms, total_consumption_mw) AS pairs,
         CASE WHEN regr_count(wind_gust_ms, total_consumption_mw) >= 2 AND regr_sxx(wind_gust_ms, total_consumption_mw) > 0 AND regr_syy(wind_gust_ms, total_consumption_mw) > 0
              THEN regr_sxy(wind_gust_ms, total_consumption_mw) / sqrt(regr_sxx(wind_gust_ms, total_consumption_mw) * regr_syy(wind_gust_ms, total_consumption_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'total_consumption_mw' AS column_x, 'wind_direction_deg' AS column_y, regr_count(wind_direction_deg, total_consumption_mw) AS pairs,
         CASE WHEN regr_count(wind_direction_deg, total_consumption_mw) >= 2 AND regr_sxx(wind_direction_deg, total_consumption_mw) > 0 AND regr_syy(wind_direction_deg, total_consumption_mw) > 0
              THEN regr_sxy(wind_direction_deg, total_consumption_mw) / sqrt(regr_sxx(wind_direction_deg, total_consumption_mw) * regr_syy(wind_direction_deg, total_consumption_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_forecast_mw' AS column_x, 'temp_c' AS column_y, regr_count(temp_c, wind_forecast_mw) AS pairs,
         CASE WHEN regr_count(temp_c, wind_forecast_mw) >= 2 AND regr_sxx(temp_c, wind_forecast_mw) > 0 AND regr_syy(temp_c, wind_forecast_mw) > 0
              THEN regr_sxy(temp_c, wind_forecast_mw) / sqrt(regr_sxx(temp_c, wind_forecast_mw) * regr_syy(temp_c, wind_forecast_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_forecast_mw' AS column_x, 'wind_speed_ms' AS column_y, regr_count(wind_speed_ms, wind_forecast_mw) AS pairs,
         CASE WHEN regr_count(wind_speed_ms, wind_forecast_mw) >= 2 AND regr_sxx(wind_speed_ms, wind_forecast_mw) > 0 AND regr_syy(wind_speed_ms, wind_forecast_mw) > 0
              THEN regr_sxy(wind_speed_ms, wind_forecast_mw) / sqrt(regr_sxx(wind_speed_ms, wind_forecast_mw) * regr_syy(wind_speed_ms, wind_forecast_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_forecast_mw' AS column_x, 'wind_gust_ms' AS column_y, regr_count(wind_gust_ms, wind_forecast_mw) AS pairs,
         CASE WHEN regr_count(wind_gust_ms, wind_forecast_mw) >= 2 AND regr_sxx(wind_gust_ms, wind_forecast_mw) > 0 AND regr_syy(wind_gust_ms, wind_forecast_mw) > 0
              THEN regr_sxy(wind_gust_ms, wind_forecast_mw) / sqrt(regr_sxx(wind_gust_ms, wind_forecast_mw) * regr_syy(wind_gust_ms, wind_forecast_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_forecast_mw' AS column_x, 'wind_direction_deg' AS column_y, regr_count(wind_direction_deg, wind_forecast_mw) AS pairs,
         CASE WHEN regr_count(wind_direction_deg, wind_forecast_mw) >= 2 AND regr_sxx(wind_direction_deg, wind_forecast_mw) > 0 AND regr_syy(wind_direction_deg, wind_forecast_mw) > 0
              THEN regr_sxy(wind_direction_deg, wind_forecast_mw) / sqrt(regr_sxx(wind_direction_deg, wind_forecast_mw) * regr_syy(wind_direction_deg, wind_forecast_mw)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'temp_c' AS column_x, 'wind_speed_ms' AS column_y, regr_count(wind_speed_ms, temp_c) AS pairs,
         CASE WHEN regr_count(wind_speed_ms, temp_c) >= 2 AND regr_sxx(wind_speed_ms, temp_c) > 0 AND regr_syy(wind_speed_ms, temp_c) > 0
              THEN regr_sxy(wind_speed_ms, temp_c) / sqrt(regr_sxx(wind_speed_ms, temp_c) * regr_syy(wind_speed_ms, temp_c)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'temp_c' AS column_x, 'wind_gust_ms' AS column_y, regr_count(wind_gust_ms, temp_c) AS pairs,
         CASE WHEN regr_count(wind_gust_ms, temp_c) >= 2 AND regr_sxx(wind_gust_ms, temp_c) > 0 AND regr_syy(wind_gust_ms, temp_c) > 0
              THEN regr_sxy(wind_gust_ms, temp_c) / sqrt(regr_sxx(wind_gust_ms, temp_c) * regr_syy(wind_gust_ms, temp_c)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'temp_c' AS column_x, 'wind_direction_deg' AS column_y, regr_count(wind_direction_deg, temp_c) AS pairs,
         CASE WHEN regr_count(wind_direction_deg, temp_c) >= 2 AND regr_sxx(wind_direction_deg, temp_c) > 0 AND regr_syy(wind_direction_deg, temp_c) > 0
              THEN regr_sxy(wind_direction_deg, temp_c) / sqrt(regr_sxx(wind_direction_deg, temp_c) * regr_syy(wind_direction_deg, temp_c)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_speed_ms' AS column_x, 'wind_gust_ms' AS column_y, regr_count(wind_gust_ms, wind_speed_ms) AS pairs,
         CASE WHEN regr_count(wind_gust_ms, wind_speed_ms) >= 2 AND regr_sxx(wind_gust_ms, wind_speed_ms) > 0 AND regr_syy(wind_gust_ms, wind_speed_ms) > 0
              THEN regr_sxy(wind_gust_ms, wind_speed_ms) / sqrt(regr_sxx(wind_gust_ms, wind_speed_ms) * regr_syy(wind_gust_ms, wind_speed_ms)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_speed_ms' AS column_x, 'wind_direction_deg' AS column_y, regr_count(wind_direction_deg, wind_speed_ms) AS pairs,
         CASE WHEN regr_count(wind_direction_deg, wind_speed_ms) >= 2 AND regr_sxx(wind_direction_deg, wind_speed_ms) > 0 AND regr_syy(wind_direction_deg, wind_speed_ms) > 0
              THEN regr_sxy(wind_direction_deg, wind_speed_ms) / sqrt(regr_sxx(wind_direction_deg, wind_speed_ms) * regr_syy(wind_direction_deg, wind_speed_ms)) END AS pearson
  FROM mart
  UNION ALL
  SELECT 'wind_gust_ms' AS column_x, 'wind_direction_deg' AS column_y, regr_count(wind_direction_deg, wind_gust_ms) AS pairs,
         CASE WHEN regr_count(wind_direction_deg, wind_gust_ms) >= 2 AND regr_sxx(wind_direction_deg, wind_gust_ms) > 0 AND regr_syy(wind_direction_deg, wind_gust_ms) > 0
              THEN regr_sxy(wind_direction_deg, wind_gust_ms) / sqrt(regr_sxx(wind_direction_deg, wind_gust_ms) * regr_syy(wind_direction_deg, wind_gust_ms)) END AS pearson
  FROM mart

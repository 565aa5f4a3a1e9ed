-- The twelve declared tests on the silver models, with failure counts.
WITH sp AS (
  SELECT time AS price_at, timezone('Europe/Helsinki', time) AS price_at_local, price AS price_eur_mwh FROM prices
), sw AS (
  SELECT station_id, time AS observed_at, timezone('Europe/Helsinki', time) AS observed_at_local
  FROM weather GROUP BY station_id, time
), sg AS (
  SELECT start_time AS generation_start, timezone('Europe/Helsinki', start_time) AS generation_start_local,
         value AS value_mw,
         CASE dataset_id WHEN 75 THEN 'wind_production'
                         WHEN 193 THEN 'total_consumption'
                         WHEN 245 THEN 'wind_forecast' END AS series
  FROM generation
), counts AS (
  SELECT 'stg_prices' AS model, 'price_at' AS column_name, 'not_null' AS test,
         (SELECT count(*) FROM sp WHERE price_at IS NULL) AS failures
  UNION ALL SELECT 'stg_prices', 'price_at', 'unique',
         (SELECT count(*) FROM (SELECT price_at FROM sp WHERE price_at IS NOT NULL GROUP BY price_at HAVING count(*) > 1))
  UNION ALL SELECT 'stg_prices', 'price_at_local', 'not_null', (SELECT count(*) FROM sp WHERE price_at_local IS NULL)
  UNION ALL SELECT 'stg_prices', 'price_eur_mwh', 'not_null', (SELECT count(*) FROM sp WHERE price_eur_mwh IS NULL)
  UNION ALL SELECT 'stg_weather', 'station_id', 'not_null', (SELECT count(*) FROM sw WHERE station_id IS NULL)
  UNION ALL SELECT 'stg_weather', 'observed_at', 'not_null', (SELECT count(*) FROM sw WHERE observed_at IS NULL)
  UNION ALL SELECT 'stg_weather', 'observed_at_local', 'not_null', (SELECT count(*) FROM sw WHERE observed_at_local IS NULL)
  UNION ALL SELECT 'stg_generation', 'series', 'not_null', (SELECT count(*) FROM sg WHERE series IS NULL)
  UNION ALL SELECT 'stg_generation', 'series', 'accepted_values',
         (SELECT count(DISTINCT series) FROM sg
          WHERE series IS NOT NULL AND series NOT IN ('wind_production', 'total_consumption', 'wind_forecast'))
  UNION ALL SELECT 'stg_generation', 'generation_start', 'not_null', (SELECT count(*) FROM sg WHERE generation_start IS NULL)
  UNION ALL SELECT 'stg_generation', 'generation_start_local', 'not_null', (SELECT count(*) FROM sg WHERE generation_start_local IS NULL)
  UNION ALL SELECT 'stg_generation', 'value_mw', 'not_null', (SELECT count(*) FROM sg WHERE value_mw IS NULL)
)
SELECT model, column_name, test, failures, failures = 0 AS passed FROM counts

-- Series dimension: one row per stored grid dataset.
SELECT dataset_id,
       CASE dataset_id WHEN 75 THEN 'wind_production'
                       WHEN 193 THEN 'total_consumption'
                       WHEN 245 THEN 'wind_forecast' END AS series,
       min(start_time) AS first_start,
       max(start_time) AS last_start,
       count(*) AS intervals,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM generation
GROUP BY dataset_id

-- Silver grid intervals: renamed, local start time, series label (NULL when unknown).
SELECT dataset_id,
       start_time AS generation_start,
       timezone('Europe/Helsinki', start_time) AS generation_start_local,
       end_time AS generation_end,
       value AS value_mw,
       CASE dataset_id WHEN 75 THEN 'wind_production'
                       WHEN 193 THEN 'total_consumption'
                       WHEN 245 THEN 'wind_forecast' END AS series
FROM generation

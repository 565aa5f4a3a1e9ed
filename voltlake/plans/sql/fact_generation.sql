-- Mean MW per series label and UTC hour of interval start.
SELECT CASE dataset_id WHEN 75 THEN 'wind_production'
                       WHEN 193 THEN 'total_consumption'
                       WHEN 245 THEN 'wind_forecast' END AS series,
       to_timestamp(floor(epoch(start_time) / 3600) * 3600) AS generation_hour,
       avg(value) AS average_mw
FROM generation
GROUP BY 1, 2

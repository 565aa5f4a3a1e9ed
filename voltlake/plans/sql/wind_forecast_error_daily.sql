-- Daily accuracy of the wind forecast against measured wind output.
WITH hourly AS (
  SELECT to_timestamp(floor(epoch(start_time) / 3600) * 3600) AS hour,
         avg(value) FILTER (WHERE dataset_id = 75) AS production,
         avg(value) FILTER (WHERE dataset_id = 245) AS forecast
  FROM generation GROUP BY 1
)
SELECT CAST(timezone('UTC', hour) AS DATE) AS day,
       count(*) AS hours,
       avg(forecast - production) AS mean_error_mw,
       avg(abs(forecast - production)) AS mean_abs_error_mw
FROM hourly
WHERE forecast IS NOT NULL AND production IS NOT NULL
GROUP BY 1

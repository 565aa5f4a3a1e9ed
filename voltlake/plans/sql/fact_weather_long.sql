-- Hourly mean and reading count of every parameter per station.
SELECT station_id, parameter_name,
       to_timestamp(floor(epoch(time) / 3600) * 3600) AS observed_hour,
       avg(parameter_value) AS average_value,
       count(*) AS readings
FROM weather
GROUP BY 1, 2, 3

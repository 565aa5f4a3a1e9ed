-- Hourly mean MW and interval count per grid dataset.
SELECT dataset_id,
       to_timestamp(floor(epoch(start_time) / 3600) * 3600) AS generation_hour,
       avg(value) AS average_mw,
       count(*) AS intervals
FROM generation
GROUP BY 1, 2

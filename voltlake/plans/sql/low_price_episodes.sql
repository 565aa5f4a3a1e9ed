-- Unbroken runs of hours without a price above zero.
WITH hourly AS (
  SELECT CAST(floor(epoch(time) / 3600) AS BIGINT) AS hour, min(price) AS lowest, max(price) AS highest, avg(price) AS mean
  FROM prices WHERE price IS NOT NULL GROUP BY 1
), low AS (
  SELECT *, CASE WHEN hour - 1 = lag(hour) OVER (ORDER BY hour) THEN 0 ELSE 1 END AS begins FROM hourly WHERE highest <= 0
), numbered AS (
  SELECT *, sum(begins) OVER (ORDER BY hour) AS episode FROM low
), wind AS (
  SELECT CAST(floor(epoch(start_time) / 3600) AS BIGINT) AS hour, avg(value) AS mw FROM generation WHERE dataset_id = 75 GROUP BY 1
)
SELECT to_timestamp(min(hour) * 3600) AS start_hour,
       to_timestamp((max(hour) + 1) * 3600) AS end_hour,
       count(*) AS hours,
       min(lowest) AS min_price_eur_mwh,
       avg(mean) AS mean_price_eur_mwh,
       avg(mw) AS wind_production_mw
FROM numbered LEFT JOIN wind USING (hour)
GROUP BY episode

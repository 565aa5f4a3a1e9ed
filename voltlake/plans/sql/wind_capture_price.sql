-- Mean price per local month: plain, weighted by wind production, and weighted by consumption.
WITH priced AS (
  SELECT to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour, avg(price) AS price FROM prices GROUP BY 1
), produced AS (
  SELECT to_timestamp(floor(epoch(start_time) / 3600) * 3600) AS hour,
         avg(value) FILTER (WHERE dataset_id = 75) AS wind,
         avg(value) FILTER (WHERE dataset_id = 193) AS consumption
  FROM generation GROUP BY 1
)
SELECT CAST(date_trunc('month', timezone('Europe/Helsinki', hour)) AS DATE) AS month,
       count(*) AS hours,
       avg(price) AS base_price_eur_mwh,
       sum(price * wind) / nullif(sum(wind), 0) AS wind_price_eur_mwh,
       sum(price * consumption) / nullif(sum(consumption), 0) AS consumption_price_eur_mwh
FROM priced JOIN produced USING (hour)
WHERE price IS NOT NULL AND wind IS NOT NULL AND consumption IS NOT NULL
GROUP BY 1

-- Mean price per UTC hour.
SELECT to_timestamp(floor(epoch(time) / 3600) * 3600) AS price_hour,
       avg(price) AS average_price_eur_mwh
FROM prices
GROUP BY 1

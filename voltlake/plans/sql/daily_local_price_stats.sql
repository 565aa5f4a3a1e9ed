-- Price statistics per Helsinki calendar day.
SELECT CAST(timezone('Europe/Helsinki', time) AS DATE) AS local_date,
       count(*) AS slots,
       count(DISTINCT floor(epoch(time) / 3600)) AS hours,
       min(price) AS min_price,
       max(price) AS max_price,
       avg(price) AS mean_price
FROM prices
GROUP BY 1

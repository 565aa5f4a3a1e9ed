-- Silver prices: stored rows with Helsinki wall-clock time.
SELECT time AS price_at,
       timezone('Europe/Helsinki', time) AS price_at_local,
       price AS price_eur_mwh
FROM prices

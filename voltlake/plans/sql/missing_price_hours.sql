-- UTC hours inside the stored price range with no price row.
WITH present AS (
  SELECT DISTINCT to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour FROM prices
), bounds AS (
  SELECT min(hour) AS first_hour, max(hour) AS last_hour FROM present
), span AS (
  SELECT unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour FROM bounds
)
SELECT hour FROM span WHERE hour NOT IN (SELECT hour FROM present)

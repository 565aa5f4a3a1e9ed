-- Station dimension: listed stations with the span and volume of their observations.
SELECT s.station_id, s.station_name, s.wind_capacity_mw,
       min(w.time) AS first_observed,
       max(w.time) AS last_observed,
       count(w.parameter_value) AS observations
FROM stations s LEFT JOIN weather w ON w.station_id = s.station_id
GROUP BY s.station_id, s.station_name, s.wind_capacity_mw

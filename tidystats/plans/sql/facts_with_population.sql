-- Every fact with the code and population of its exact region label.
SELECT o.obs_id, o.region, r.code, r.population
FROM observations o LEFT JOIN regions r ON o.region = r.region

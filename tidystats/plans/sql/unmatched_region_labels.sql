-- Region labels of facts that are not dimension members.
SELECT region, count(*) AS n_rows FROM observations
WHERE region NOT IN (SELECT region FROM regions)
GROUP BY region

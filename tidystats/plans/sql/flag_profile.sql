-- Missing-value reasons per table and their share of all the table's rows.
SELECT o.table_code, o.value_flag, count(*) AS n_rows,
       count(*) / max(t.total) AS share
FROM observations o
JOIN (SELECT table_code, count(*) AS total FROM observations GROUP BY table_code) t
  ON o.table_code = t.table_code
WHERE o.value_flag IS NOT NULL
GROUP BY o.table_code, o.value_flag

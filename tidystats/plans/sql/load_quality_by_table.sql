-- Total, numeric and flagged rows per table.
SELECT table_code, count(*) AS total_rows, count(value) AS numeric_rows,
       count(*) - count(value) AS flagged_rows
FROM observations GROUP BY table_code

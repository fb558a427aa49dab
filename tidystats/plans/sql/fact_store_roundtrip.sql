-- Rows written to the fact store: every observations row, repeated rows each time.
SELECT count(*) AS row_count FROM observations

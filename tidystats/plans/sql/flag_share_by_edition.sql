-- Flagged share of each table per release edition and its change from the previous edition.
WITH ed AS (SELECT source_path, min(edition) AS edition FROM releases GROUP BY source_path),
per AS (
    SELECT o.table_code, e.edition, count(*) AS n_rows, count(*) FILTER (WHERE o.value IS NULL) AS n_flagged
    FROM observations o JOIN ed e ON o.source_path = e.source_path
    GROUP BY o.table_code, e.edition
)
SELECT table_code, edition, n_rows, n_flagged, n_flagged / n_rows AS flagged_share,
       lag(edition) OVER w AS prev_edition,
       n_flagged / n_rows - lag(n_flagged / n_rows) OVER w AS change
FROM per WINDOW w AS (PARTITION BY table_code ORDER BY edition)

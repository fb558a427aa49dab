-- Dimension regions with no report-year bed-capacity fact.
SELECT code, name_en, population FROM regions r
WHERE NOT EXISTS (
    SELECT 1 FROM observations o
    WHERE o.table_code = '47310-09' AND o.year = 2023 AND o.dimension_1 = 'Alle Einrichtungen'
      AND o.region = r.region)

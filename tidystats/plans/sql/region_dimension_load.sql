-- The validated region dimension: every row unchanged.
SELECT region, code, name_en, population FROM regions

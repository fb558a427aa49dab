"""Declared schemas of the stored tables and of the raw workbook rows.

Every scan uses one of these instead of schema inference, so a job reads the
same types whatever files it is pointed at.
"""

from pyspark.sql import types as T

CELL = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("num", T.DoubleType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(CELL)),
])

REGIONS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("name_en", T.StringType()),
    T.StructField("population", T.LongType()),
])

# Columns of a loaded fact row, in stored order (obs_id is assigned by the archive).
FACT_COLUMNS = [
    "source_path", "row_no", "table_code", "statistic", "region", "dimension_1",
    "dimension_2", "measure", "year", "unit", "value", "value_flag",
]

FACTS = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("table_code", T.StringType()),
    T.StructField("statistic", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("dimension_1", T.StringType()),
    T.StructField("dimension_2", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("value_flag", T.StringType()),
])

OBSERVATIONS = T.StructType([T.StructField("obs_id", T.LongType())] + FACTS.fields)

BOUNDARIES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

RELEASES = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("edition", T.IntegerType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("n_sheets", T.IntegerType()),
    T.StructField("size_bytes", T.LongType()),
])

TABLES = {
    "sheet_rows": SHEET_ROWS,
    "regions": REGIONS,
    "observations": OBSERVATIONS,
    "boundaries": BOUNDARIES,
    "releases": RELEASES,
}

# Fact key: one statistical fact, whatever release states it.
FACT_KEY = ["table_code", "region", "dimension_1", "dimension_2", "measure", "year", "unit"]

# Series key: one time series of a table (a fact key without the year).
SERIES_KEY = ["table_code", "region", "dimension_1", "dimension_2", "measure", "unit"]

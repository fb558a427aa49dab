"""Where published figures come from: the workbook row behind each, and what the newest workbook says.

Every figure is the largest value among the facts that compete for it. One pass
over the facts gives each row the figures it competes for, and one aggregate then
carries the largest value together with its row and the newest source's value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidystats.plans.spec import ARCHIVE, ReportSpec

# Marks of a region's rows in the bed and the staff table; staffing is reported where both exist.
_HAS_BEDS, _HAS_STAFF = "has beds", "has staff"


def _competing(obs: DataFrame, spec: ReportSpec) -> DataFrame:
    """Fact rows once for every figure they compete for: ``report, figure`` and the row."""
    c = F.col
    national = ((c("table_code") == spec.national_table) & (c("region") == spec.national_region)
                & c("unit").isin(list(spec.national_units)))
    pinned = (c("dimension_1") == spec.total_pin) & (c("year") == spec.report_year)
    beds, staff = pinned & (c("table_code") == spec.capacity_table), pinned & (c("table_code") == spec.staffing_table)
    figures = [("national_trends", figure, national & (c("measure") == label)) for figure, label in spec.national_measures.items()]
    figures += [("capacity_by_region", figure, beds & (c("measure") == label)) for figure, label in spec.capacity_measures.items()]
    figures += [("staffing_by_region", figure, staff & (c("measure") == label)) for figure, label in spec.staffing_measures.items()]
    figures += [("staffing_by_region", "beds", beds & (c("measure") == spec.beds_measure)),
                (None, _HAS_BEDS, beds), (None, _HAS_STAFF, staff)]
    slots = F.array_compact(F.array(*[
        F.when(test, F.struct(F.lit(report).cast("string").alias("report"), F.lit(figure).alias("figure"))) for report, figure, test in figures]))
    return (obs.where(national | beds | staff)
            .select("region", "year", "value", "source_path", "row_no", F.explode(slots).alias("slot"))
            .select("slot.*", "region", "year", "value", "source_path", "row_no"))


def figure_sources(obs: DataFrame, regions: DataFrame, published: DataFrame, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """One row per published figure that has a value, with the fact row that supplies it.

    ``published`` is ``(source_path, published_at)``, one row per path. Among rows with the
    reported value, the one from the newest workbook supplies it, then the one with the smallest
    row number. ``outdated`` tells that the newest workbook with a value states another one.
    """
    rows = _competing(obs, spec).join(published, "source_path", "left")
    has_value = F.col("value").isNotNull()
    found = rows.groupBy("report", "figure", "region", "year").agg(
        F.count("value").alias("n_rows"),
        F.max(F.when(has_value, F.struct("value", "published_at", "source_path", (-F.col("row_no")).alias("above")))).alias("best"),
        F.max(F.when(has_value, F.struct("published_at", "source_path", "value"))).alias("newest"))
    region = Window.partitionBy("region")
    staffed = F.max(F.col("figure") == _HAS_BEDS).over(region) & F.max(F.col("figure") == _HAS_STAFF).over(region)
    kept = found.withColumn("staffed", staffed).where(
        "report is not null and best is not null and (report != 'staffing_by_region' or staffed)")
    national = F.col("report") == "national_trends"
    return (kept.join(regions.select("region", F.col("code").alias("region_code")), "region", "left")
            .where(national | F.col("region_code").isNotNull())
            .select("report", "year", F.when(~national, F.col("region_code")).alias("code"), "figure",
                    F.col("best.value").alias("value"), F.col("best.source_path").alias("source_path"),
                    (-F.col("best.above")).alias("row_no"), "n_rows", F.col("newest.value").alias("newest_value"),
                    (F.col("newest.value") != F.col("best.value")).alias("outdated")))

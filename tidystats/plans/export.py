"""Export: the three reports and the findings from the stored facts, as files.

``analysis_export`` computes national trends, regional capacity, regional
staffing and the headline findings, writes the reports as CSV and the
findings as nested JSON under one output folder (replacing an earlier run),
and returns one row per result with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidystats.plans import reports as R
from tidystats.plans.spec import ARCHIVE, ReportSpec
from tidystats.sources.results import findings_json, result_csv


def _counted_csv(df: DataFrame, path: str, name: str) -> int:
    obs = Observation(name)
    result_csv(df.observe(obs, F.count(F.lit(1)).alias("n")), path)
    return int(obs.get["n"])


def analysis_export(spark: SparkSession, obs: DataFrame, regions: DataFrame, out_dir: str,
                    spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Write the reports and findings under ``out_dir``; one row per result with its count."""
    out = out_dir.rstrip("/")
    national = R.national_trends(obs, spec).orderBy(F.col("year").asc_nulls_first()).persist()
    cap = R.capacity_by_region(obs, regions, spec).persist()
    staff = R.staffing_by_region(obs, regions, spec).persist()
    counts = [
        ("national_trends", _counted_csv(national, f"{out}/national_trends", "national")),
        ("capacity_by_region", _counted_csv(cap, f"{out}/capacity_by_region", "capacity")),
        ("staffing_by_region", _counted_csv(staff, f"{out}/staffing_by_region", "staffing")),
    ]
    findings_json(R.findings(national, cap, staff), f"{out}/findings")
    counts.append(("findings", 1))
    for df in (national, cap, staff):
        df.unpersist()
    return spark.createDataFrame(counts, "result string, row_count bigint")

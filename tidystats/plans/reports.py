"""The hospital reports as lazy DataFrames over the fact table and dimension.

* national trends: one row per year with the national indicators;
* capacity: beds, intensive-care beds, utilisation and per-100,000 rates per
  region, for one report year or for every year;
* staffing: staff counts, beds and nursing-to-bed ratios per region;
* findings: one row of headline figures built from the three.

Each pivot is one aggregation and aggregates before it joins the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystats.functions.numeric import pct_change, round_half_even
from tidystats.operators.indicators import (
    _attach,
    disparity,
    exact_median,
    extremes,
    median_split,
    per_capita_rate,
    period_endpoints,
    positions,
    ratio_pair,
    rebase_index,
    truncate_count,
)
from tidystats.operators.relate import (
    dimension_join,
    measure_pivot,
    melt_series,
    slice_facts,
)
from tidystats.plans.spec import ARCHIVE, ReportSpec

NATIONAL_COLUMNS = ["year", "hospitals", "beds", "cases", "avg_length_of_stay_days",
                    "bed_occupancy_pct"]


def national_slice(obs: DataFrame, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """National total rows of the national table in the indicator units."""
    return slice_facts(obs, table_code=spec.national_table, region=spec.national_region,
                       unit=list(spec.national_units))


def national_trends(obs: DataFrame, spec: ReportSpec = ARCHIVE, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per year (NULL year is one row) with the national indicators.

    Breakdowns, editions and repeated rows all compete in the maximum; a year
    with none of the measures still appears with NULLs.
    """
    rows = national_slice(obs, spec)
    wide = measure_pivot(rows, [*by, "year"], spec.national_measures)
    return wide.select(*by, *NATIONAL_COLUMNS)


def _capacity_pivot(obs: DataFrame, spec: ReportSpec, keys: list[str],
                    year: int | None, pin: bool = True) -> DataFrame:
    preds = {"table_code": spec.capacity_table}
    if pin:
        preds["dimension_1"] = spec.total_pin
    if year is not None:
        preds["year"] = year
    rows = slice_facts(obs, **preds)
    if year is None:
        rows = rows.filter(F.col("year").isNotNull())
    return measure_pivot(rows, keys, spec.capacity_measures)


def regional_pivot(obs: DataFrame, spec: ReportSpec = ARCHIVE, year: int | None = None,
                   by_breakdown: bool = False) -> DataFrame:
    """Capacity and staff measures per region label (and year) in one pass.

    One scan of the bed and staff tables pinned to the all-facilities total,
    one aggregation: each measure is the largest value of its label in its
    table, and ``has_capacity`` / ``has_staff`` tell whether the label has
    any row in each table. Capacity and staffing reports both derive from
    this single aggregate, so a plan that needs both shuffles once.

    With ``by_breakdown`` the total is not pinned and every facility
    breakdown (``dimension_1``, NULL its own group) gets its own row. The two
    tables share their breakdown labels, so this pairs beds and staff of the
    same breakdown without a join.
    """
    keys = ["region"] if year is not None else ["year", "region"]
    if by_breakdown:
        keys.append("dimension_1")
    preds = {"table_code": [spec.capacity_table, spec.staffing_table]}
    if not by_breakdown:
        preds["dimension_1"] = spec.total_pin
    if year is not None:
        preds["year"] = year
    rows = slice_facts(obs, **preds)
    if year is None:
        rows = rows.filter(F.col("year").isNotNull())
    in_cap = F.col("table_code") == spec.capacity_table
    in_staff = F.col("table_code") == spec.staffing_table
    aggs = [F.max(F.when(in_cap & (F.col("measure") == label), F.col("value"))).alias(alias)
            for alias, label in spec.capacity_measures.items()]
    aggs += [F.max(F.when(in_staff & (F.col("measure") == label), F.col("value"))).alias(alias)
             for alias, label in spec.staffing_measures.items()]
    aggs += [F.max(in_cap).alias("has_capacity"), F.max(in_staff).alias("has_staff")]
    return rows.groupBy(*keys).agg(*aggs)


def capacity(obs: DataFrame, regions: DataFrame, spec: ReportSpec = ARCHIVE,
             year: int | None = None, pivot: DataFrame | None = None) -> DataFrame:
    """Regional capacity with per-100,000 rates.

    With ``year`` the report year only (no year column); without it every
    non-NULL year, keyed by (year, code). ``pivot`` reuses a
    :func:`regional_pivot` already built for the same year.
    """
    keys = ["region"] if year is not None else ["year", "region"]
    wide = _capacity_pivot(obs, spec, keys, year) if pivot is None else pivot.filter("has_capacity")
    joined = dimension_join(wide, regions.select("region", "code", "name_en", "population"))
    rated = per_capita_rate(joined, {"beds_per_100k": "beds", "icu_beds_per_100k": "icu_beds"},
                            per=spec.per_inhabitants)
    lead = [] if year is not None else ["year"]
    return rated.select(*lead, "code", "name_en", "population", "beds", "icu_beds",
                        "utilization_pct", "beds_per_100k", "icu_beds_per_100k")


def capacity_by_region(obs: DataFrame, regions: DataFrame, spec: ReportSpec = ARCHIVE,
                       year: int | None = None) -> DataFrame:
    """Report-year capacity ordered by beds per 100,000 descending, ties by code."""
    yr = spec.report_year if year is None else year
    out = capacity(obs, regions, spec, yr)
    return out.orderBy(F.col("beds_per_100k").desc_nulls_last(), F.col("code").asc())


def staffing(obs: DataFrame, regions: DataFrame, spec: ReportSpec = ARCHIVE,
             year: int | None = None, pivot: DataFrame | None = None) -> DataFrame:
    """Staff counts, beds and nursing ratios per region with rows in both slices."""
    wide = (pivot if pivot is not None else regional_pivot(obs, spec, year)).filter(
        F.col("has_capacity") & F.col("has_staff"))
    joined = wide.join(regions.select("region", "code", "name_en"), on="region", how="inner")
    rated = ratio_pair(joined, "fte_nursing", "beds", "nursing_fte_per_bed",
                       "beds_per_nursing_fte")
    lead = [] if year is not None else ["year"]
    return rated.select(*lead, "code", "name_en", "fte_total", "fte_physicians", "fte_nursing",
                        "beds", "nursing_fte_per_bed", "beds_per_nursing_fte")


def staffing_by_region(obs: DataFrame, regions: DataFrame, spec: ReportSpec = ARCHIVE,
                       year: int | None = None) -> DataFrame:
    """Report-year staffing ordered by nursing FTE per bed descending, ties by code."""
    yr = spec.report_year if year is None else year
    out = staffing(obs, regions, spec, yr)
    return out.orderBy(F.col("nursing_fte_per_bed").desc_nulls_last(), F.col("code").asc())


def staffing_ratios_by_breakdown(obs: DataFrame, regions: DataFrame, spec: ReportSpec = ARCHIVE,
                                 year: int | None = None) -> DataFrame:
    """Report-year nursing staff per bed for the total and every facility breakdown.

    One row per member region and breakdown with rows in both the bed and the
    staff table. The ratios come from the unrounded inputs, as in
    :func:`staffing`.
    """
    yr = spec.report_year if year is None else year
    wide = regional_pivot(obs, spec, yr, by_breakdown=True).filter(
        F.col("has_capacity") & F.col("has_staff"))
    joined = dimension_join(wide, regions.select("region", "code"))
    rated = ratio_pair(joined, "fte_nursing", "beds", "nursing_fte_per_bed",
                       "beds_per_nursing_fte")
    return rated.select("code", "dimension_1", "beds", "fte_nursing", "nursing_fte_per_bed",
                        "beds_per_nursing_fte")


def report_year_tables(obs: DataFrame, regions: DataFrame, spec: ReportSpec = ARCHIVE):
    """National trends, report-year capacity and staffing sharing one regional pivot."""
    pivot = regional_pivot(obs, spec, spec.report_year)
    return (national_trends(obs, spec),
            capacity(obs, regions, spec, spec.report_year, pivot),
            staffing(obs, regions, spec, spec.report_year, pivot))


def report_figures(facts: DataFrame, regions: DataFrame, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Every figure of the three reports in long form: ``report, year, code, figure, value``."""
    year = F.lit(spec.report_year)
    reports = {
        "national_trends": national_trends(facts, spec).withColumn("code", F.lit(None).cast("string")),
        "capacity_by_region": capacity(facts, regions, spec, spec.report_year).withColumn("year", year),
        "staffing_by_region": staffing(facts, regions, spec, spec.report_year).withColumn("year", year),
    }
    parts = []
    for name, report in reports.items():
        figures = [c for c in report.columns if c not in ("year", "code", "name_en", "population")]
        wide = report.select("year", "code", *[F.col(c).cast("double").alias(c) for c in figures])
        parts.append(wide.unpivot(["year", "code"], figures, "figure", "value").withColumn("report", F.lit(name)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def changed_figures(old: DataFrame, new: DataFrame, regions: DataFrame, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Report figures that differ between two states of the facts, with both values and the change.

    A figure that one side lacks is NULL there, and so is its change.
    """
    both = report_figures(old, regions, spec).withColumn("is_new", F.lit(False)).unionByName(
        report_figures(new, regions, spec).withColumn("is_new", F.lit(True)))
    pairs = both.groupBy("report", "year", "code", "figure").agg(
        F.max(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"),
        F.max(F.when(F.col("is_new"), F.col("value"))).alias("new_value"))
    return (pairs.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .withColumn("change", F.col("new_value") - F.col("old_value")))


FINDINGS_COLUMNS = [
    "first_year", "last_year",
    "hospitals_first", "hospitals_last", "hospitals_pct_change",
    "beds_first", "beds_last", "beds_pct_change",
    "cases_first", "cases_last", "cases_pct_change",
    "los_first", "los_last", "occupancy_first", "occupancy_last",
    "highest_region", "highest_value", "lowest_region", "lowest_value",
    "disparity_ratio", "mean_rate",
    "leanest_region", "leanest_beds_per_nurse_fte", "richest_region", "richest_beds_per_nurse_fte",
]


def findings(national: DataFrame, cap: DataFrame, staff: DataFrame) -> DataFrame:
    """One row of headline figures from the three reports.

    Each part is a global aggregate (always exactly one row, NULLs when its
    input is empty), so the three are joined as single broadcast rows.
    Rounding sends halves to even.
    """
    ends = period_endpoints(national.filter(F.col("year").isNotNull()), "year",
                            ["hospitals", "beds", "cases", "avg_length_of_stay_days",
                             "bed_occupancy_pct"])
    trend = ends.select(
        "first_year", "last_year",
        *[c for m in ("hospitals", "beds", "cases") for c in (
            truncate_count(f"{m}_first").alias(f"{m}_first"),
            truncate_count(f"{m}_last").alias(f"{m}_last"),
            pct_change(f"{m}_first", f"{m}_last").alias(f"{m}_pct_change"))],
        round_half_even("avg_length_of_stay_days_first", 1).alias("los_first"),
        round_half_even("avg_length_of_stay_days_last", 1).alias("los_last"),
        round_half_even("bed_occupancy_pct_first", 1).alias("occupancy_first"),
        round_half_even("bed_occupancy_pct_last", 1).alias("occupancy_last"),
    )
    rate_ext = extremes(cap, "beds_per_100k", "name_en", "code").select(
        F.col("highest_label").alias("highest_region"), "highest_value",
        F.col("lowest_label").alias("lowest_region"), "lowest_value")
    rate_disp = disparity(cap, "beds_per_100k")
    staff_ext = extremes(staff, "beds_per_nursing_fte", "name_en", "code",
                         prefix_high="leanest", prefix_low="richest",
                         high_tie_smallest=False, low_tie_largest=False).select(
        F.col("leanest_label").alias("leanest_region"),
        F.col("leanest_value").alias("leanest_beds_per_nurse_fte"),
        F.col("richest_label").alias("richest_region"),
        F.col("richest_value").alias("richest_beds_per_nurse_fte"))
    # extremes() groups by nothing, so each part is one aggregate row.
    out = trend
    for part in (rate_ext, rate_disp, staff_ext):
        out = _attach(out, part, ())
    return out.select(*FINDINGS_COLUMNS)


def headline_changes(found: DataFrame) -> DataFrame:
    """Dashboard headline numbers from the findings row (halves to even)."""
    return found.select(
        "hospitals_last", "hospitals_pct_change", "beds_last", "beds_pct_change",
        round_half_even(F.col("cases_last") / 1000000.0, 1).alias("cases_last_millions"),
        "cases_pct_change", "los_last",
        round_half_even(F.col("los_last") - F.col("los_first"), 1).alias("los_change_days"),
        "occupancy_last",
        round_half_even(F.col("occupancy_last") - F.col("occupancy_first"), 1)
        .alias("occupancy_change_pp"),
    )


def trend_index(national: DataFrame) -> DataFrame:
    """Facilities, beds and cases indexed to the first complete year (= 100)."""
    return rebase_index(national, "year", {"hospitals_index": "hospitals",
                                           "beds_index": "beds", "cases_index": "cases"})


def trend_long(index: DataFrame) -> DataFrame:
    """The index series in long form, one row per year and series, NULLs kept."""
    return melt_series(index, ["year"], {"hospitals": "hospitals_index", "beds": "beds_index",
                                         "cases": "cases_index"})


def capacity_disparity_by_year(cap_years: DataFrame) -> DataFrame:
    """Per year: highest and lowest rate with their regions, ratio and mean rate."""
    ext = extremes(cap_years, "beds_per_100k", "name_en", "code", by=["year"])
    disp = disparity(cap_years, "beds_per_100k", by=["year"])
    return ext.join(disp, on="year", how="inner").select(
        "year", F.col("n_rows").alias("n_regions"),
        F.col("highest_label").alias("highest_region"), "highest_value",
        F.col("lowest_label").alias("lowest_region"), "lowest_value",
        "disparity_ratio", "mean_rate")


def staffing_extremes_by_year(staff_years: DataFrame) -> DataFrame:
    """Per year: leanest and richest staffing and the exact median beds per nurse."""
    metric = "beds_per_nursing_fte"
    ext = extremes(staff_years, metric, "name_en", "code", by=["year"],
                   prefix_high="leanest", prefix_low="richest",
                   high_tie_smallest=False, low_tie_largest=False)
    med = exact_median(staff_years, metric, by=["year"])
    rows = staff_years.filter(F.col(metric).isNotNull()).select("year", metric)
    at_or_above = (rows.join(med, on="year", how="inner")
                   .groupBy("year").agg(F.count_if(F.col(metric) >= F.col("median"))
                                        .alias("n_at_or_above")))
    return (ext.join(med, on="year", how="inner").join(at_or_above, on="year", how="inner")
            .select("year", F.col("n_rows").alias("n_regions"),
                    F.col("leanest_label").alias("leanest_region"),
                    F.col("leanest_value"),
                    F.col("richest_label").alias("richest_region"),
                    F.col("richest_value"), "median", "n_at_or_above"))


def league_movement(cap_years: DataFrame) -> DataFrame:
    """Position per year by beds per 100,000 and the change from the year before."""
    rows = cap_years.filter(F.col("beds_per_100k").isNotNull()).select("year", "code",
                                                                         "beds_per_100k")
    ranked = positions(rows, ["year"], [F.col("beds_per_100k").desc(), F.col("code").asc()])
    prev = ranked.select(F.col("code"), (F.col("year") + 1).alias("year"),
                         F.col("position").alias("prev_position"))
    out = ranked.join(prev, on=["year", "code"], how="left")
    return out.select("year", "code", "beds_per_100k", F.col("position").cast("int"),
                      F.col("prev_position").cast("int"),
                      (F.col("prev_position") - F.col("position")).cast("int").alias("moved"))


def region_change_league(cap_years: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """Change of beds per 100,000 per region between two years, ranked by the change.

    Only regions with a rate in both years take part. ``change`` is the
    difference of the published (rounded) rates to one decimal, halves away
    from zero; ``pct_change`` follows the headline rule (halves to even, 0.0
    for a zero base). Position 1 is the largest increase, ties by code.
    """
    rate = F.col("beds_per_100k")
    rows = cap_years.filter(F.col("year").isin(from_year, to_year) & rate.isNotNull())
    pair = rows.groupBy("code", "name_en").agg(
        F.max(F.when(F.col("year") == from_year, rate)).alias("rate_from"),
        F.max(F.when(F.col("year") == to_year, rate)).alias("rate_to"))
    both = pair.filter(F.col("rate_from").isNotNull() & F.col("rate_to").isNotNull())
    changed = both.select(
        "code", "name_en", "rate_from", "rate_to",
        F.round(F.col("rate_to") - F.col("rate_from"), 1).alias("change"),
        pct_change(F.col("rate_from"), F.col("rate_to")).alias("pct_change"))
    ranked = positions(changed, [], [F.col("change").desc(), F.col("code").asc()])
    return ranked.select("code", "name_en", F.lit(from_year).alias("from_year"),
                         F.lit(to_year).alias("to_year"), "rate_from", "rate_to", "change",
                         "pct_change", F.col("position").cast("int"))


def region_league(cap: DataFrame, staff: DataFrame) -> DataFrame:
    """Leagues of the three map metrics: gapless positions, value descending."""
    parts = [
        cap.select(F.lit("beds_per_100k").alias("metric"), "code", "name_en",
                   F.col("beds_per_100k").alias("value")),
        cap.select(F.lit("icu_beds_per_100k").alias("metric"), "code", "name_en",
                   F.col("icu_beds_per_100k").alias("value")),
        staff.select(F.lit("beds_per_nursing_fte").alias("metric"), "code", "name_en",
                     F.col("beds_per_nursing_fte").alias("value")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("value").isNotNull())
    ranked = positions(rows, ["metric"], [F.col("value").desc(), F.col("code").asc()])
    return ranked.select("metric", "code", "name_en", "value",
                         F.col("position").cast("int"))


def series_trend_slope(national: DataFrame) -> DataFrame:
    """Least-squares slope and intercept of each national indicator over the years."""
    series = {c: c for c in NATIONAL_COLUMNS[1:]}
    long = melt_series(national.filter(F.col("year").isNotNull()), ["year"], series)
    rows = long.filter(F.col("value").isNotNull()).withColumn("x", F.col("year").cast("double"))
    agg = rows.groupBy("series").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope("value", "x").alias("__slope"),
        F.regr_intercept("value", "x").alias("__intercept"),
    )
    names = national.sparkSession.createDataFrame([(s,) for s in series], "series string")
    out = names.join(agg, on="series", how="left")
    enough = F.col("n_points") >= 2
    return out.select(
        "series", F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points"),
        F.when(enough, F.col("__slope")).alias("slope"),
        F.when(enough, F.col("__intercept")).alias("intercept"))


def median_split_staffing(staff: DataFrame) -> DataFrame:
    """Regions at or above the median beds per nursing FTE."""
    out = median_split(staff.select("code", "beds_per_nursing_fte"), "beds_per_nursing_fte")
    return out.select("code", "beds_per_nursing_fte", "median", "at_or_above")



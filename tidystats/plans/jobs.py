"""Jobs over a folder of archive tables, one per report or check.

Every job takes the session and the folder holding the tables
(``<folder>/<table>.parquet``), reads what it needs with declared schemas and
returns a lazy DataFrame; nothing is collected to the driver. The report
specification defaults to the archive's labels and report year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidystats.functions.numeric import pct_change, round_half_up, safe_div
from tidystats.operators import geo as G
from tidystats.operators import ingest as I
from tidystats.operators import quality as Q
from tidystats.operators import versions as V
from tidystats.operators.indicators import per_capita_rate
from tidystats.operators.labels import repair_labels
from tidystats.operators.relate import attribute_lookup, measure_pivot, member_filter, slice_facts
from tidystats.plans import reports as R
from tidystats.plans.etl import etl, merge_into_store, stored_facts
from tidystats.plans.export import analysis_export as export
from tidystats.plans.merge import CURRENT_FACTS, facts_by_table, merge_facts
from tidystats.plans.provenance import figure_sources
from tidystats.plans.spec import ARCHIVE, ARCHIVE_SHEET_PREFIX, ReportSpec
from tidystats.schemas import OBSERVATIONS, REGIONS, SERIES_KEY
from tidystats.session import work_dir
from tidystats.sources.boundaries import write_collections
from tidystats.sources.dimension import dimension_load
from tidystats.sources.facts import fact_store
from tidystats.sources.results import findings_json, read_findings_json, read_result_csv, result_csv
from tidystats.sources.store import VersionedStore
from tidystats.sources.tables import read_table, spread, table_path
from tidystats.streaming import ingest as S
from tidystats.streaming import merge as M
from tidystats.streaming import releases as W


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def _regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "regions")


# ---------------------------------------------------------------- reports

def national_trends(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """One row per year with the five national indicators, by year (NULL first)."""
    out = R.national_trends(_obs(spark, tables_dir), spec)
    return out.orderBy(F.col("year").asc_nulls_first())


def capacity_by_region(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Beds, intensive-care beds, utilisation and per-100,000 rates per region."""
    return R.capacity_by_region(_obs(spark, tables_dir), _regions(spark, tables_dir), spec)


def staffing_by_region(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Staff counts, beds and nursing-to-bed ratios per region in the report year."""
    return R.staffing_by_region(_obs(spark, tables_dir), _regions(spark, tables_dir), spec)


def _three_reports(spark, tables_dir, spec):
    return R.report_year_tables(_obs(spark, tables_dir), _regions(spark, tables_dir), spec)


def headline_findings(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """One row: national change first to last year, bed disparity, staffing extremes."""
    return R.findings(*_three_reports(spark, tables_dir, spec))


def headline_changes(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Dashboard headline levels, percentage changes and point changes."""
    return R.headline_changes(headline_findings(spark, tables_dir, spec))


def trend_index(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """National facilities, beds and cases indexed to the first complete year."""
    return R.trend_index(R.national_trends(_obs(spark, tables_dir), spec))


def trend_long(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """The index series in long form for charting."""
    return R.trend_long(trend_index(spark, tables_dir, spec))


def series_trend_slope(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Least-squares time trend of every national indicator."""
    return R.series_trend_slope(R.national_trends(_obs(spark, tables_dir), spec))


def capacity_all_years(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Regional capacity and rates for every non-NULL year at once."""
    return R.capacity(_obs(spark, tables_dir), _regions(spark, tables_dir), spec, None)


def staffing_all_years(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Regional staffing and ratios for every non-NULL year at once."""
    return R.staffing(_obs(spark, tables_dir), _regions(spark, tables_dir), spec, None)


def capacity_disparity_by_year(spark: SparkSession, tables_dir: str,
                               spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Per year: highest and lowest bed rate, their ratio and the mean rate."""
    return R.capacity_disparity_by_year(capacity_all_years(spark, tables_dir, spec))


def staffing_extremes_by_year(spark: SparkSession, tables_dir: str,
                              spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Per year: leanest and richest staffing and the median beds per nurse."""
    return R.staffing_extremes_by_year(staffing_all_years(spark, tables_dir, spec))


def league_movement(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Each region's league position by beds per 100,000 and its move since last year."""
    return R.league_movement(capacity_all_years(spark, tables_dir, spec))


def approx_rate_quantiles(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of regional beds per 100,000 per year.

    ``percentile_approx`` is a mergeable sketch: partial sketches are built
    per task and merged, so no group is gathered whole.
    """
    rows = capacity_all_years(spark, tables_dir, spec).filter(F.col("beds_per_100k").isNotNull())
    q = F.percentile_approx("beds_per_100k", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n_regions"), q.alias("q"))
    return agg.select("year", "n_regions", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def region_league(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """League tables of the three map metrics."""
    _, cap, staff = _three_reports(spark, tables_dir, spec)
    return R.region_league(cap, staff)


def median_split_staffing(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Regions whose beds per nursing FTE reach the median of all regions."""
    obs = _obs(spark, tables_dir)
    return R.median_split_staffing(R.staffing(obs, _regions(spark, tables_dir), spec,
                                              spec.report_year))


def capacity_by_ownership(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Report-year capacity per region for the total and every facility breakdown."""
    obs = _obs(spark, tables_dir)
    wide = R._capacity_pivot(obs, spec, ["region", "dimension_1"], spec.report_year, pin=False)
    joined = wide.join(_regions(spark, tables_dir).select("region", "code", "population"),
                       on="region", how="inner")
    rated = per_capita_rate(joined, {"beds_per_100k": "beds", "icu_beds_per_100k": "icu_beds"},
                            per=spec.per_inhabitants)
    return rated.select("code", "dimension_1", "beds", "icu_beds", "utilization_pct",
                        "beds_per_100k", "icu_beds_per_100k")


def staffing_by_ownership(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Report-year staff counts per region for the total and every breakdown."""
    rows = slice_facts(_obs(spark, tables_dir), table_code=spec.staffing_table,
                       year=spec.report_year)
    wide = measure_pivot(rows, ["region", "dimension_1"], spec.staffing_measures)
    joined = wide.join(_regions(spark, tables_dir).select("region", "code"), on="region",
                       how="inner")
    return joined.select("code", "dimension_1", "fte_total", "fte_physicians", "fte_nursing",
                         round_half_up(safe_div(F.col("fte_nursing"), F.col("fte_total")), 3)
                         .alias("nursing_share"))


def per_capita_all_measures(spark: SparkSession, tables_dir: str,
                            spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Per-100,000 rates for every count measure of every table, region and year."""
    rows = slice_facts(_obs(spark, tables_dir), unit=spec.count_unit).filter(
        F.col("year").isNotNull())
    keys = ["table_code", "region", "dimension_1", "dimension_2", "measure", "year"]
    per_key = rows.groupBy(*keys).agg(F.max("value").alias("value"))
    joined = per_key.join(_regions(spark, tables_dir).select("region", "code", "population"),
                          on="region", how="inner")
    rated = per_capita_rate(joined, {"per_100k": "value"}, per=spec.per_inhabitants)
    return rated.select("table_code", "code", "dimension_1", "dimension_2", "measure", "year",
                        "value", "per_100k")


def total_consistency(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Per year: national bed total against the sum of the member regions' totals."""
    obs = _obs(spark, tables_dir)
    rows = slice_facts(obs, table_code=spec.capacity_table, dimension_1=spec.total_pin,
                       measure=spec.beds_measure).filter(F.col("year").isNotNull())
    per_label = rows.groupBy("year", "region").agg(F.max("value").alias("v"))
    members = member_filter(per_label, _regions(spark, tables_dir), on="region", keep=True)
    regional = members.groupBy("year").agg(F.sum("v").alias("regions_sum"),
                                           F.count("v").alias("n_regions"))
    national = (per_label.filter(F.col("region") == spec.national_region)
                .select("year", F.col("v").alias("national_value")))
    out = national.join(regional, on="year", how="full")
    return out.select(
        "year", "national_value", "regions_sum",
        F.coalesce(F.col("n_regions"), F.lit(0)).alias("n_regions"),
        (F.col("regions_sum") - F.col("national_value")).alias("difference"))


def breakdown_over_total(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Count breakdowns whose value exceeds the all-facilities total of their group."""
    group = ["table_code", "region", "dimension_2", "measure", "year"]
    rows = slice_facts(_obs(spark, tables_dir), unit=spec.count_unit)
    per = rows.groupBy(*group, "dimension_1").agg(F.max("value").alias("v"))
    total = F.max(F.when(F.col("dimension_1") == spec.total_pin, F.col("v"))).over(Window.partitionBy(*group))
    return (per.withColumn("total_value", total)
            .filter((F.col("dimension_1") != spec.total_pin) & (F.col("v") > F.col("total_value")))
            .select(*group, "dimension_1", F.col("v").alias("breakdown_value"), "total_value"))


def regions_missing_report(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Dimension regions without bed-capacity facts in the report year."""
    rows = slice_facts(_obs(spark, tables_dir), table_code=spec.capacity_table,
                       year=spec.report_year, dimension_1=spec.total_pin).select("region")
    regions = _regions(spark, tables_dir)
    return regions.join(rows, on="region", how="left_anti").select("code", "name_en",
                                                                  "population")


def facts_with_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact with its region code and population (NULL for unknown labels)."""
    obs = _obs(spark, tables_dir).select("obs_id", "region")
    return attribute_lookup(obs, _regions(spark, tables_dir)).select("obs_id", "region", "code",
                                                                     "population")


def unmatched_region_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region labels of facts that are not dimension members, with their row counts."""
    per_label = _obs(spark, tables_dir).groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"))
    return member_filter(per_label, _regions(spark, tables_dir), keep=False)


# ---------------------------------------------------------------- profiles

def measure_catalog(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Data dictionary of tables, measures and units."""
    return Q.measure_catalog(_obs(spark, tables_dir), spec.national_region)


def load_quality_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, numeric and flagged fact counts per table."""
    return Q.load_quality(_obs(spark, tables_dir), ["table_code"])


def flag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value reasons per table with their share of the table's rows."""
    return Q.flag_profile(_obs(spark, tables_dir))


def coverage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts, values and regions with values per table and year."""
    return Q.coverage_by_year(_obs(spark, tables_dir))


def conflicting_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys the archive states with different values."""
    return Q.conflicting_facts(_obs(spark, tables_dir))


def repeated_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts loaded more than once: rows equal in everything but the row id."""
    obs = _obs(spark, tables_dir)
    identity = [c for c in obs.columns if c != "obs_id"]
    return Q.repeated_rows(obs, identity, ["source_path"], "copy_groups", "extra_rows")


def fact_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of required columns, the unique region key and the value-or-flag rule."""
    obs = _obs(spark, tables_dir)
    regions = _regions(spark, tables_dir)
    facts = Q.constraint_violations(obs, "observations", ["table_code", "region", "measure"])
    dim = Q.constraint_violations(regions, "regions", ["region", "code", "name_en", "population"],
                                  key="region")
    return facts.unionByName(dim).unionByName(Q.value_flag_violations(obs))


def series_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year of every series, the values then and the change."""
    obs = _obs(spark, tables_dir)
    per_year = obs.groupBy(*SERIES_KEY, "year").agg(F.max("value").alias("v"))
    ends = per_year.groupBy(*SERIES_KEY).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by(F.struct("v"), F.col("year")).alias("__f"),
        F.max_by(F.struct("v"), F.col("year")).alias("__l"))
    return ends.select(*SERIES_KEY, "first_year", "last_year",
                       F.col("__f.v").alias("first_value"), F.col("__l.v").alias("last_value"),
                       pct_change(F.col("__f.v"), F.col("__l.v")).alias("pct_change"))


def year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of every series against the year before.

    Rows are moved once, to their series; the years are summed up and compared there.
    """
    obs = _obs(spark, tables_dir).filter(F.col("year").isNotNull()).select(*SERIES_KEY, "year", "value").repartition(*SERIES_KEY)
    per_year = obs.groupBy(*SERIES_KEY, "year").agg(F.max("value").alias("value"))
    w = Window.partitionBy(*SERIES_KEY).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_val = F.lag("value").over(w)
    with_prev = per_year.select(*SERIES_KEY, "year", "value",
                                F.when(prev_year == F.col("year") - 1, prev_val).alias("prev_value"))
    change = F.col("value") - F.col("prev_value")
    return with_prev.select(
        *SERIES_KEY, "year", "value", "prev_value", change.alias("change"),
        F.bround(F.when(F.col("prev_value") != 0, change / F.col("prev_value") * 100.0), 1)
        .alias("pct_change"))


def approx_distinct_series(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of series with a value per table (HyperLogLog++ sketch)."""
    obs = _obs(spark, tables_dir).filter(F.col("value").isNotNull())
    key = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in
                       ("region", "dimension_1", "dimension_2", "measure", "unit")],
                     *[F.col(c).isNull() for c in
                       ("region", "dimension_1", "dimension_2", "measure", "unit")])
    return obs.groupBy("table_code").agg(F.approx_count_distinct(key, rsd).alias("n_series"))


# ---------------------------------------------------------------- releases

def release_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release catalogue cleaned to one row per workbook with its arrival delay."""
    return V.release_arrivals(read_table(spark, tables_dir, "releases"))


def release_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the facts into a stored table that keeps the newest published value of each.

    The table lies in ``out_dir`` (default: a new folder below the shared
    checkpoint folder). Facts it already holds stay unless a newer release
    restates them. The facts of earlier editions are stored first, then those of the
    newest edition are merged into them. Returns the merged table.
    """
    facts, releases = _obs(spark, tables_dir), read_table(spark, tables_dir, "releases")
    store = out_dir or work_dir(spark, "release_upsert")
    editions = V.source_editions(releases)
    newest = editions.where(F.col("edition") == F.lit(editions.agg(F.max("edition")).first()[0])).select("source_path")
    merge_into_store(spark, facts.join(newest, "source_path", "left_anti"), releases, store)
    return merge_into_store(spark, facts.join(newest, "source_path", "left_semi"), releases, store)


def latest_edition_trends(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """National trends over only the newest published version of each fact."""
    current = V.release_upsert(_obs(spark, tables_dir), read_table(spark, tables_dir, "releases"))
    return R.national_trends(current, spec).orderBy(F.col("year").asc_nulls_first())


def trends_by_edition(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """National indicators as each release edition reported them."""
    editions = V.source_editions(read_table(spark, tables_dir, "releases"))
    rows = R.national_slice(_obs(spark, tables_dir), spec).filter(F.col("year").isNotNull())
    tagged = rows.join(editions, on="source_path", how="inner")
    return R.national_trends(tagged, spec, by=("edition",)).filter(F.col("year").isNotNull())


def release_impact(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE,
                   prefix: str = ARCHIVE_SHEET_PREFIX) -> DataFrame:
    """Published figures that change once the arrived workbooks are merged into the facts.

    For review before a release is merged; nothing is stored. The reports'
    filters are on parts of the fact key, so only the rows they use are merged.
    """
    stored = _obs(spark, tables_dir).select(*M.MERGE_COLUMNS)
    arrived = I.tidy_observations(_sheet_rows(spark, tables_dir), prefix).select(*M.MERGE_COLUMNS)
    published = V.source_published(read_table(spark, tables_dir, "releases"))
    return R.changed_figures(V.current_facts(stored, published),
                             V.current_facts(stored.unionByName(arrived), published),
                             _regions(spark, tables_dir), spec)


def edition_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each fact's value changed from one edition to the next that restates it."""
    return V.edition_revisions(_obs(spark, tables_dir), read_table(spark, tables_dir, "releases"))


# ---------------------------------------------------------------- ingest

def _sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "sheet_rows"))


def sheet_inventory(spark: SparkSession, tables_dir: str, prefix: str = ARCHIVE_SHEET_PREFIX) -> DataFrame:
    """Every sheet with whether it is a selected, usable data sheet and its row count."""
    return I.sheet_inventory(_sheet_rows(spark, tables_dir), prefix)


def header_align(spark: SparkSession, tables_dir: str, prefix: str = ARCHIVE_SHEET_PREFIX) -> DataFrame:
    """Cell positions of the canonical fields for every usable data sheet."""
    return I.header_align(_sheet_rows(spark, tables_dir), prefix)


def value_decode(spark: SparkSession, tables_dir: str, prefix: str = ARCHIVE_SHEET_PREFIX) -> DataFrame:
    """Each data row's value cell as a number or a named missing-value flag."""
    return I.value_decode(_sheet_rows(spark, tables_dir), prefix)


def year_decode(spark: SparkSession, tables_dir: str, prefix: str = ARCHIVE_SHEET_PREFIX) -> DataFrame:
    """Each data row's year when its text is plainly all digits."""
    return I.year_decode(_sheet_rows(spark, tables_dir), prefix)


def sheet_header_variants(spark: SparkSession, tables_dir: str,
                          prefix: str = ARCHIVE_SHEET_PREFIX) -> DataFrame:
    """Distinct header layouts of the data sheets."""
    return I.sheet_header_variants(_sheet_rows(spark, tables_dir), prefix)


def unparsed_value_texts(spark: SparkSession, tables_dir: str,
                         prefix: str = ARCHIVE_SHEET_PREFIX) -> DataFrame:
    """Distinct value texts that cannot be read as numbers."""
    return I.unparsed_value_texts(_sheet_rows(spark, tables_dir), prefix)


def repeated_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook rows delivered more than once, per workbook and sheet."""
    return I.repeated_sheet_rows(_sheet_rows(spark, tables_dir))


def ingest_quarantine(spark: SparkSession, tables_dir: str,
                      prefix: str = ARCHIVE_SHEET_PREFIX, out_dir: str | None = None) -> DataFrame:
    """Write the workbook rows the load leaves out, with the reason, to a table; return it."""
    path = f"{out_dir or work_dir(spark, 'ingest_quarantine')}/quarantine"
    left_out = I.ingest_quarantine(_sheet_rows(spark, tables_dir), prefix)
    left_out.write.mode("overwrite").parquet(path)
    return spark.read.schema(left_out.schema).parquet(path)


# ---------------------------------------------------------------- load and store

def etl_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
             prefix: str = ARCHIVE_SHEET_PREFIX) -> DataFrame:
    """Load the workbook rows into a fresh fact store and return the stored rows.

    ``out_dir`` defaults to a new folder under the session's shared
    checkpoint folder.
    """
    target = out_dir or work_dir(spark, "etl_load")
    report = etl(spark, table_path(tables_dir, "sheet_rows"), table_path(tables_dir, "regions"),
                 target, prefix)
    return stored_facts(spark, report)


def region_dimension_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated region dimension (fails on a NULL column or repeated label)."""
    return dimension_load(spark, table_path(tables_dir, "regions"))


def fact_store_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store all observations partitioned by table code and return the row count."""
    target = out_dir or work_dir(spark, "fact_store")
    counts = fact_store(_obs(spark, tables_dir), target)
    return spark.createDataFrame([(counts["rows"],)], "row_count bigint")


# ---------------------------------------------------------------- maps

def _boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "boundaries")


def boundary_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary features, one row each, with name and geometry type."""
    return G.boundary_scan(_boundaries(spark, tables_dir))


def feature_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exterior rings of every boundary feature."""
    return G.feature_rings(_boundaries(spark, tables_dir))


def label_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label position of every mapped region."""
    return G.label_points(_boundaries(spark, tables_dir), _regions(spark, tables_dir))


def boundary_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of all outlines and its middle latitude."""
    return G.boundary_extent(_boundaries(spark, tables_dir))


def boundary_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary features that cannot be mapped or drawn, with reasons."""
    return G.boundary_issues(_boundaries(spark, tables_dir), _regions(spark, tables_dir))


def map_metric(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Bed rate, display name and colour-scale value for every boundary feature."""
    obs = _obs(spark, tables_dir)
    regions = _regions(spark, tables_dir)
    cap = R.capacity(obs, regions, spec, spec.report_year)
    return G.feature_metric_join(_boundaries(spark, tables_dir), regions, cap, "beds_per_100k")


# ---------------------------------------------------------------- files and SQL

def result_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Write the capacity report as CSV and return it read back with its schema."""
    report = capacity_by_region(spark, tables_dir, spec)
    path = f"{out_dir or work_dir(spark, 'result_csv')}/capacity_by_region"
    result_csv(report, path)
    back = read_result_csv(spark, path, report.schema)
    return back.orderBy(F.col("beds_per_100k").desc_nulls_last(), F.col("code").asc())


def findings_json_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Write the headline findings as nested JSON and return them read back flat."""
    found = headline_findings(spark, tables_dir, spec)
    path = f"{out_dir or work_dir(spark, 'findings_json')}/findings"
    findings_json(found, path)
    return read_findings_json(spark, path, found.schema)


def analysis_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Compute and write the three reports and the findings; one row per result."""
    return export(spark, _obs(spark, tables_dir), _regions(spark, tables_dir),
                  out_dir or work_dir(spark, "analysis_export"), spec)


# A question users commonly ask of the stored facts, used when no SQL is given:
# rows, values and member regions with facts per statistical table.
DEFAULT_FACT_SQL = """
SELECT o.table_code, count(*) AS n_rows, count(o.value) AS n_values,
       count(DISTINCT o.region) AS n_regions
FROM observations o JOIN regions r ON o.region = r.region
GROUP BY o.table_code
"""


def sql_over_facts(spark: SparkSession, tables_dir: str, sql: str | None = None) -> DataFrame:
    """Answer a SQL query over the facts (``observations``) and the dimension (``regions``)."""
    return fact_query(spark, table_path(tables_dir, "observations"),
                      table_path(tables_dir, "regions"), sql or DEFAULT_FACT_SQL)


def fact_query(spark: SparkSession, facts_path: str, regions_path: str, sql: str) -> DataFrame:
    """Run ``sql`` with the stored facts and dimension registered as views.

    ``facts_path`` may be an archive table or a store written by the load
    (partitioned by table code); the dimension is read with its schema.
    """
    spark.read.parquet(facts_path).createOrReplaceTempView("observations")
    spark.read.schema(REGIONS).parquet(regions_path).createOrReplaceTempView("regions")
    return spark.sql(sql)


# ---------------------------------------------------------------- streams

def incremental_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       prefix: str = ARCHIVE_SHEET_PREFIX) -> DataFrame:
    """Stream the workbook rows into a fresh fact store and return what it holds."""
    base = out_dir or work_dir(spark, "incremental_ingest")
    S.incremental_ingest(spark, table_path(tables_dir, "sheet_rows"),
                         table_path(tables_dir, "regions"), f"{base}/store",
                         f"{base}/checkpoint", prefix)
    return S.stored_facts(spark, f"{base}/store")


def arrival_load_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        prefix: str = ARCHIVE_SHEET_PREFIX) -> DataFrame:
    """Stream the workbook rows and return per-workbook load counts."""
    base = out_dir or work_dir(spark, "arrival_load_counts")
    S.arrival_load_counts(spark, table_path(tables_dir, "sheet_rows"), f"{base}/counts",
                          f"{base}/checkpoint", prefix)
    return S.load_counts(spark, f"{base}/counts")


def streaming_fact_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         prefix: str = ARCHIVE_SHEET_PREFIX) -> DataFrame:
    """Stream the workbook rows into the current facts, newest publication winning."""
    base = out_dir or work_dir(spark, "streaming_fact_merge")
    releases = read_table(spark, tables_dir, "releases")
    M.streaming_fact_merge(spark, table_path(tables_dir, "sheet_rows"), releases,
                           f"{base}/store", f"{base}/checkpoint", prefix)
    return M.merged_facts(spark, _obs(spark, tables_dir), releases, f"{base}/store")


def weekly_release_arrivals(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Stream the release catalogue and return deliveries per arrival week."""
    base = out_dir or work_dir(spark, "weekly_release_arrivals")
    W.weekly_release_arrivals(spark, table_path(tables_dir, "releases"), f"{base}/weeks",
                              f"{base}/checkpoint")
    return W.weekly_arrivals(spark, f"{base}/weeks")


# ---------------------------------------------------------------- further reports

def region_share_of_national(spark: SparkSession, tables_dir: str,
                             spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Each member region's count as a share of the national figure.

    For every count measure (unit ``Anzahl``), breakdown and non-NULL year:
    the region's largest value, the national total's largest value and the
    share in percent (two decimals, halves away from zero; NULL when either
    value is NULL or the national value is 0). Shows which regions carry a
    national figure and whether regions add up to it.
    """
    key = ["table_code", "dimension_1", "dimension_2", "measure", "year"]
    rows = slice_facts(_obs(spark, tables_dir), unit=spec.count_unit).filter(
        F.col("year").isNotNull())
    per_label = rows.groupBy(*key, "region").agg(F.max("value").alias("value"))
    national = F.max(F.when(F.col("region") == spec.national_region, F.col("value"))).over(
        Window.partitionBy(*key))
    joined = per_label.withColumn("national_value", national).join(
        _regions(spark, tables_dir).select("region", "code"), on="region", how="inner")
    share = round_half_up(safe_div(F.col("value") * 100.0, F.col("national_value")), 2)
    return joined.select(*key, "code", "value", "national_value", share.alias("share_pct"))


def measure_unit_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures reported under more than one unit within a table.

    Such measures cannot be compared across rows without first pinning the
    unit. Lists the distinct non-NULL units in order, whether a NULL unit
    also occurs, and the number of rows. The per-unit counts are combined
    map-side; the unit list of a measure is bounded by its distinct units.
    """
    per_unit = _obs(spark, tables_dir).groupBy("table_code", "measure", "unit").agg(
        F.count(F.lit(1)).alias("__n"))
    per_measure = per_unit.groupBy("table_code", "measure").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.array_sort(F.collect_list("unit")).alias("units"),
        F.max(F.col("unit").isNull()).alias("has_null_unit"),
        F.sum("__n").alias("n_rows"))
    return per_measure.filter(F.col("n_units") > 1)


def flag_share_by_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of flagged values per table and release edition, against the edition before.

    An edition that suppresses more cells than its predecessor shows a
    positive change. Workbooks missing from the release catalogue are
    ignored. The window runs per table over its editions only.
    """
    editions = V.source_editions(read_table(spark, tables_dir, "releases"))
    tagged = _obs(spark, tables_dir).join(editions, on="source_path", how="inner")
    per = tagged.groupBy("table_code", "edition").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_flagged"))
    per = per.withColumn("flagged_share", F.col("n_flagged") / F.col("n_rows"))
    w = Window.partitionBy("table_code").orderBy("edition")
    return per.select("table_code", "edition", "n_rows", "n_flagged", "flagged_share",
                      F.lag("edition").over(w).alias("prev_edition"),
                      (F.col("flagged_share") - F.lag("flagged_share").over(w)).alias("change"))


def staffing_by_ownership_ratios(spark: SparkSession, tables_dir: str,
                                 spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Report-year nursing FTE per bed and beds per nursing FTE for every facility breakdown.

    Beds and nursing staff of the same region and breakdown (``dimension_1``,
    NULL its own group) come from one aggregate over both tables; groups
    present in only one table, and labels outside the region dimension, are
    left out. Ratios round halves away from zero to 3 and 2 decimals.
    """
    return R.staffing_ratios_by_breakdown(_obs(spark, tables_dir), _regions(spark, tables_dir),
                                          spec)


def region_change_league(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE,
                         from_year: int | None = None, to_year: int | None = None) -> DataFrame:
    """Regions ranked by the change of beds per 100,000 between two years.

    ``to_year`` defaults to the report year and ``from_year`` to the year
    before it; pass both for a longer span. The year filter reaches the scan,
    so only the two years are aggregated.
    """
    end = spec.report_year if to_year is None else to_year
    start = end - 1 if from_year is None else from_year
    cap_years = R.capacity(_obs(spark, tables_dir), _regions(spark, tables_dir), spec, None)
    return R.region_change_league(cap_years, start, end)


def breakdown_share_of_total(spark: SparkSession, tables_dir: str,
                             spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Each facility breakdown's beds as a share of its region's all-facilities beds, per year.

    Shows the mix of ownership and size classes behind a region's capacity.
    One row per member region, non-NULL year and named breakdown (the pinned
    total and NULL breakdowns are not parts). ``beds`` and ``total_beds`` are
    the largest values of the bed measure; ``share_pct`` is beds * 100 /
    total_beds to one decimal, halves away from zero, NULL without a total
    or for a zero total. The total comes from a window over the few
    breakdowns of one region and year, not from a self-join.
    """
    rows = slice_facts(_obs(spark, tables_dir), table_code=spec.capacity_table,
                       measure=spec.beds_measure).filter(F.col("year").isNotNull())
    per = rows.groupBy("region", "year", "dimension_1").agg(F.max("value").alias("beds"))
    in_group = Window.partitionBy("region", "year")
    total = F.max(F.when(F.col("dimension_1") == spec.total_pin, F.col("beds"))).over(in_group)
    with_total = per.withColumn("total_beds", total)
    parts = with_total.filter(F.col("dimension_1").isNotNull()
                              & (F.col("dimension_1") != spec.total_pin))
    joined = parts.join(_regions(spark, tables_dir).select("region", "code"), on="region",
                        how="inner")
    share = round_half_up(safe_div(F.col("beds") * 100.0, F.col("total_beds")), 1)
    return joined.select("year", "code", "dimension_1", "beds", "total_beds",
                         share.alias("share_pct"))


# ---------------------------------------------------------------- review

def report_provenance(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """The workbook row behind every published figure, and what the newest workbook says instead."""
    published = V.source_published(read_table(spark, tables_dir, "releases"))
    return figure_sources(_obs(spark, tables_dir), _regions(spark, tables_dir), published, spec)


def region_label_repair(spark: SparkSession, tables_dir: str, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """The intended region of every label in facts and boundaries that is no member of the dimension."""
    regions = _regions(spark, tables_dir).select("region", "code")
    known = regions.unionByName(spark.createDataFrame([(spec.national_region, None)], "region string, code string"))
    facts = _obs(spark, tables_dir).groupBy(F.col("region").alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    features = (_boundaries(spark, tables_dir).where("name is not null").groupBy(F.col("name").alias("label"))
                .agg(F.count_distinct("feature_id").alias("n_features")))
    labels = facts.join(features, "label", "full").fillna(0, ["n_rows", "n_features"])
    unknown = labels.join(known.select(F.col("region").alias("label")), "label", "left_anti")
    return repair_labels(unknown, known).select("label", "distance", "n_candidates", "region", "code", "n_rows", "n_features")


def implausible_values(spark: SparkSession, tables_dir: str, prefix: str = ARCHIVE_SHEET_PREFIX,
                       change_unit: str = "Veränderung in %") -> DataFrame:
    """Newly arrived values far from the stored history of their series, to review before merging.

    Values in ``change_unit`` are changes, which have no usual size.
    """
    arrived = (I.tidy_observations(_sheet_rows(spark, tables_dir), prefix, with_text=True)
               .where(~F.col("unit").eqNullSafe(change_unit))
               .select("source_path", "sheet", "row_no", *SERIES_KEY[:-1], "year", "unit", "raw_text", "value").distinct())
    return Q.implausible_values(arrived, _obs(spark, tables_dir))


def map_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None, spec: ReportSpec = ARCHIVE) -> DataFrame:
    """Write a GeoJSON map file for each of the three map metrics and return what they show.

    The files lie under ``maps`` in ``out_dir``, one folder for each metric.
    """
    pivot = R.regional_pivot(_obs(spark, tables_dir), spec, spec.report_year)
    regions = _regions(spark, tables_dir)
    beds = R.capacity(None, regions, spec, spec.report_year, pivot).select("code", "name_en", "beds_per_100k", "icu_beds_per_100k")
    staff = R.staffing(None, regions, spec, spec.report_year, pivot).select("code", "beds_per_nursing_fte")
    found = G.feature_metrics(_boundaries(spark, tables_dir), regions, beds.join(staff, "code", "left"),
                              ["beds_per_100k", "icu_beds_per_100k", "beds_per_nursing_fte"])
    properties = {name: F.col(name) for name in ("feature_id", "name", "code", "display_name", "value", "scaled")}
    write_collections(found, f"{out_dir or work_dir(spark, 'map_export')}/maps", "metric", "feature_id", properties)
    return found.drop("geometry").select("metric", "feature_id", "name", "code", "display_name", "value", "scaled")


# ---------------------------------------------------------------- store in versions

def fact_store_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None, loads: int = 4) -> DataFrame:
    """Store the facts in several loads, then merge the small files these leave: files per table code before and after.

    A load holds the facts of some of the workbooks, as they arrive over time.
    """
    store = VersionedStore(spark, out_dir or work_dir(spark, "fact_store_compaction"), OBSERVATIONS)
    load = F.pmod(F.xxhash64("source_path"), F.lit(loads))
    for number in range(loads):
        loaded = store.append(_obs(spark, tables_dir).where(load == number))
    after = store.files(store.compact())
    before = store.files(loaded).select("table_code", F.col("n_files").alias("files_before"))
    return after.join(before, "table_code").select("table_code", "n_rows", "files_before", F.col("n_files").alias("files_after"))


def versioned_fact_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         prefix: str = ARCHIVE_SHEET_PREFIX) -> DataFrame:
    """Merge the arrived workbooks into the stored current facts as a new version; what changed per table code."""
    published = V.source_published(read_table(spark, tables_dir, "releases"))
    store = VersionedStore(spark, out_dir or work_dir(spark, "versioned_fact_merge"), CURRENT_FACTS)
    store.append(facts_by_table(_obs(spark, tables_dir), published))
    return merge_facts(store, I.tidy_observations(_sheet_rows(spark, tables_dir), prefix), published)

"""Indicators over pivoted report tables.

Whole-table statistics (a median, a base row, a min and max) are computed as
an aggregate and joined back instead of as an unpartitioned window, which
would move every row into one task. With grouping columns ``by`` the same
operators work per group in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidystats.functions.numeric import pct_change as _pct_change_expr
from tidystats.functions.numeric import round_half_even, round_half_up, safe_div

_ONE = "__one_row_key"


def _attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-group statistics back to their rows.

    Without ``by`` the statistics are one aggregate row, a proven size bound,
    so that single row is broadcast on a constant key.
    """
    if by:
        return df.join(stats, on=list(by), how="left")
    return (df.withColumn(_ONE, F.lit(0))
            .join(F.broadcast(stats.withColumn(_ONE, F.lit(0))), on=_ONE, how="left")
            .drop(_ONE))


def attach_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Every row of ``df`` with the columns of the single row of ``row``, a global aggregate."""
    return _attach(df, row, ())


def per_capita_rate(df: DataFrame, cols: Mapping[str, str], population: str = "population",
                    per: int = 100000, digits: int = 1) -> DataFrame:
    """``value * per / population`` (multiplied first), rounded half away from zero.

    ``cols`` maps output column to input column. NULL for a NULL input or a
    population of 0.
    """
    out = df
    for alias, src in cols.items():
        rate = safe_div(F.col(src).cast("double") * float(per), F.col(population))
        out = out.withColumn(alias, round_half_up(rate, digits))
    return out


def ratio_pair(df: DataFrame, a: str, b: str, a_per_b: str, b_per_a: str,
               digits_ab: int = 3, digits_ba: int = 2) -> DataFrame:
    """``a / b`` and ``b / a`` from the unrounded inputs, halves away from zero."""
    return (df.withColumn(a_per_b, round_half_up(safe_div(F.col(a), F.col(b)), digits_ab))
              .withColumn(b_per_a, round_half_up(safe_div(F.col(b), F.col(a)), digits_ba)))


def pct_change(df: DataFrame, first: str, last: str, out: str, digits: int = 1) -> DataFrame:
    """Percentage change, half to even; 0.0 for a zero base, NULL for a NULL input."""
    return df.withColumn(out, _pct_change_expr(first, last, digits))


def point_change(df: DataFrame, first: str, last: str, out: str, digits: int = 1) -> DataFrame:
    """Difference of (already rounded) endpoints, rounded half to even."""
    return df.withColumn(out, round_half_even(F.col(last) - F.col(first), digits))


def truncate_count(c) -> Column:
    """A count truncated toward zero to an integer (NULL for NULL or NaN)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("long")


def report_precision(df: DataFrame, counts: Iterable[str] = (), levels: Iterable[str] = (),
                     digits: int = 1) -> DataFrame:
    """Truncate counts to integers and round levels half to even."""
    out = df
    for c in counts:
        out = out.withColumn(c, truncate_count(c))
    for c in levels:
        out = out.withColumn(c, round_half_even(c, digits))
    return out


def period_endpoints(df: DataFrame, order: str, cols: Iterable[str],
                     by: Sequence[str] = ()) -> DataFrame:
    """First and last period and each metric's value in them, NULL values kept.

    Rows with a NULL period are ignored. Output: ``first_<order>``,
    ``last_<order>``, ``<col>_first`` and ``<col>_last``. Pure aggregates
    (``min_by``/``max_by`` of a struct), combined map-side.
    """
    cols = list(cols)
    payload = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(*by).agg(
        F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"last_{order}"),
        F.min_by(payload, F.col(order)).alias("__first"),
        F.max_by(payload, F.col(order)).alias("__last"),
    )
    return agg.select(
        *by, f"first_{order}", f"last_{order}",
        *[F.col("__first").getField(c).alias(f"{c}_first") for c in cols],
        *[F.col("__last").getField(c).alias(f"{c}_last") for c in cols],
    )


def extremes(df: DataFrame, metric: str, label: str, tie: str, by: Sequence[str] = (),
             prefix_high: str = "highest", prefix_low: str = "lowest",
             high_tie_smallest: bool = True, low_tie_largest: bool = True) -> DataFrame:
    """Label and value of the highest and lowest non-NULL metric per group.

    Ties are broken by ``tie``: by default the smallest ``tie`` wins the
    highest and the largest wins the lowest. Computed as ``min_by``/``max_by``
    over a struct ordering, so no sort and no window is needed.
    """
    rows = df.filter(F.col(metric).isNotNull())
    payload = F.struct(F.col(label).alias("label"), F.col(metric).alias("value"))
    neg = -F.col(metric)
    if high_tie_smallest:
        high = F.min_by(payload, F.struct(neg, F.col(tie)))
    else:
        high = F.max_by(payload, F.struct(F.col(metric), F.col(tie)))
    if low_tie_largest:
        low = F.max_by(payload, F.struct(neg, F.col(tie)))
    else:
        low = F.min_by(payload, F.struct(F.col(metric), F.col(tie)))
    agg = rows.groupBy(*by).agg(high.alias("__hi"), low.alias("__lo"),
                                F.count(F.lit(1)).alias("n_rows"))
    return agg.select(
        *by, "n_rows",
        F.col("__hi.label").alias(f"{prefix_high}_label"),
        F.col("__hi.value").alias(f"{prefix_high}_value"),
        F.col("__lo.label").alias(f"{prefix_low}_label"),
        F.col("__lo.value").alias(f"{prefix_low}_value"),
    )


def exact_mean(c, scale: int = 1) -> Column:
    """Mean of values with at most ``scale`` decimals, summed as DECIMAL.

    Summing exact decimals makes the result independent of row order, so a
    mean that sits on a rounding tie rounds the same way on every run.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.cast(f"decimal(38,{scale})"))


def disparity(df: DataFrame, metric: str, by: Sequence[str] = (), scale: int = 1) -> DataFrame:
    """Highest over lowest (2 dp) and the unweighted mean (1 dp), halves to even.

    Inputs are already rounded rates; the ratio is NULL when the lowest is 0.
    """
    rows = df.filter(F.col(metric).isNotNull())
    agg = rows.groupBy(*by).agg(F.max(metric).alias("__hi"), F.min(metric).alias("__lo"),
                                exact_mean(metric, scale).alias("__mean"))
    return agg.select(
        *by,
        round_half_even(safe_div(F.col("__hi"), F.col("__lo")), 2).alias("disparity_ratio"),
        F.bround(F.col("__mean"), 1).cast("double").alias("mean_rate"),
    )


def exact_median(df: DataFrame, metric: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact median of the non-NULL metric per group (mean of the two middle values).

    ``F.median`` keeps a value-to-count map per group, so its memory grows with
    the number of distinct values, not rows; report metrics are rounded, which
    bounds that number by the value range.
    """
    rows = df.filter(F.col(metric).isNotNull())
    return rows.groupBy(*by).agg(F.median(metric).cast("double").alias("median"))


def median_split(df: DataFrame, metric: str, by: Sequence[str] = (),
                 out: str = "at_or_above") -> DataFrame:
    """Rows with a non-NULL metric, the group median and whether they reach it."""
    rows = df.filter(F.col(metric).isNotNull())
    med = exact_median(rows, metric, by)
    return _attach(rows, med, by).withColumn(out, F.col(metric) >= F.col("median"))


def minmax_scale(df: DataFrame, metric: str, out: str = "scaled",
                 by: Sequence[str] = (), reference: DataFrame | None = None) -> DataFrame:
    """``(v - min) / (max - min)`` over non-NULL values; 0.0 for a constant metric.

    ``reference`` supplies the values the bounds come from (default ``df``).
    NULL stays NULL.
    """
    ref = df if reference is None else reference
    bounds = ref.groupBy(*by).agg(F.min(metric).alias("__lo"), F.max(metric).alias("__hi"))
    joined = _attach(df, bounds, by)
    v = F.col(metric)
    scaled = (F.when(v.isNull(), F.lit(None).cast("double"))
              .when(F.col("__hi") == F.col("__lo"), F.lit(0.0))
              .otherwise((v - F.col("__lo")) / (F.col("__hi") - F.col("__lo"))))
    return joined.withColumn(out, scaled).drop("__lo", "__hi")


def rebase_index(df: DataFrame, order: str, cols: Mapping[str, str],
                 by: Sequence[str] = ()) -> DataFrame:
    """Index series with the first complete row equal to 100.

    Rows lacking ``order`` or any input are dropped first; the base is the
    remaining row with the smallest ``order``. ``cols`` maps output column to
    input column. ``value / base * 100``, unrounded; NULL when the base is 0.
    """
    inputs = list(cols.values())
    rows = df.dropna(subset=[order, *inputs])
    base = rows.groupBy(*by).agg(
        F.min_by(F.struct(*[F.col(c).alias(f"__base_{c}") for c in inputs]), F.col(order))
        .alias("__base"))
    base = base.select(*by, "__base.*")
    joined = _attach(rows, base, by)
    out = joined.select(
        *by, order,
        *[(safe_div(F.col(src), F.col(f"__base_{src}")) * 100.0).alias(alias)
          for alias, src in cols.items()],
    )
    return out


def positions(df: DataFrame, by: Sequence[str], order: Sequence[Column],
              out: str = "position", partitions: int | None = None) -> DataFrame:
    """Gapless 1-based position within each group by the given ordering.

    The ordering must be total (end it with a unique tie-break) so positions
    are deterministic. A window partitioned by the group would sort a whole
    group in one task; instead the rows are range-partitioned on
    ``(by, order)``, so a large group spreads over many tasks. Each row's
    position is its rank inside its partition (consecutive ids after the
    sort) plus the number of rows of the same group in earlier partitions,
    taken from a per-(partition, group) count table whose size is bounded by
    the number of partitions plus the number of groups. Building the plan
    runs one job, which writes the sorted rows to the checkpoint folder.
    """
    by = list(by)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in by] + list(order)
    # Checkpointed once (to the shared checkpoint folder) so the counts and
    # the rows they are joined back to see the same range partitions.
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    stats = ranged.groupBy("__part", *by).agg(F.min("__id").alias("__first"),
                                              F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    stats = stats.select(F.col("__part").alias("__spart"),
                         *[F.col(c).alias(f"__s_{c}") for c in by], "__first", "__before")
    cond = [ranged["__part"] == stats["__spart"]] + [ranged[c].eqNullSafe(stats[f"__s_{c}"])
                                                      for c in by]
    joined = ranged.join(stats, on=cond, how="inner")
    pos = (F.col("__id") - F.col("__first") + 1 + F.col("__before")).cast("int")
    return joined.select(*df.columns, pos.alias(out))


def ordered_result(df: DataFrame, col: str, descending: bool = False,
                   tie: str | None = None) -> DataFrame:
    """Sort by ``col`` (NULLs lowest: first ascending, last descending), then ``tie``."""
    first = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_first()
    keys = [first] + ([F.col(tie).asc()] if tie else [])
    return df.orderBy(*keys)


def metric_ranking(df: DataFrame, metric: str, label: str, tie: str,
                   descending: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """League table: rows with a non-NULL metric and their gapless position."""
    rows = df.filter(F.col(metric).isNotNull())
    primary = F.col(metric).desc() if descending else F.col(metric).asc()
    return positions(rows, by, [primary, F.col(tie).asc()])

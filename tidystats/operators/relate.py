"""Slicing, pivoting and joining long fact tables.

The fact table is long: one row per (entity, attribute, value). Reports pin a
slice, pivot the measures they need into columns and join the region
dimension. Totals are ordinary rows (the national total shares the region
column, the all-facilities total shares ``dimension_1``), so a slice pins one
level before anything is aggregated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slice_facts(df: DataFrame, **predicates) -> DataFrame:
    """AND of exact tests: a scalar means equality, a list or tuple means IN.

    ``slice_facts(obs, table_code="47310-09", year=2023, unit=["Anzahl"])``.
    The filters reach the Parquet scan (and partition pruning on
    ``table_code``) because they are plain column comparisons.
    """
    cond: Column | None = None
    for col, want in predicates.items():
        if isinstance(want, (list, tuple, set, frozenset)):
            test = F.col(col).isin(list(want))
        else:
            test = F.col(col) == F.lit(want)
        cond = test if cond is None else cond & test
    return df if cond is None else df.filter(cond)


def measure_pivot(df: DataFrame, keys: Iterable[str], measures: Mapping[str, str],
                  measure_col: str = "measure", value_col: str = "value") -> DataFrame:
    """Long to wide: per key, the largest non-NULL value of each named measure.

    ``measures`` maps output column to measure label. An absent or flagged
    measure is NULL, never 0. A key survives even when none of its rows carry
    one of the measures. One hash aggregation with partial (map-side)
    aggregation, so a hot key is combined before the shuffle.
    """
    aggs = [
        F.max(F.when(F.col(measure_col) == F.lit(label), F.col(value_col))).alias(alias)
        for alias, label in measures.items()
    ]
    return df.groupBy(*keys).agg(*aggs)


def dimension_join(facts: DataFrame, dim: DataFrame, on: str = "region",
                   how: str = "inner") -> DataFrame:
    """Equi-join facts to the dimension on the exact label.

    An inner join also drops the national total and unknown labels. The join
    strategy is left to the optimizer: a dimension below the broadcast
    threshold (measured from file statistics, or at runtime by adaptive
    execution) is broadcast, a larger one is shuffled, and a hot label is
    split by adaptive skew handling.
    """
    return facts.join(dim, on=on, how=how)


def broadcast_if_small(df: DataFrame, max_rows: int, bound: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``max_rows`` rows.

    For a side whose row count is bounded by something other than the data
    volume (one row per sheet, per workbook) but whose size the optimizer
    cannot estimate (a filtered scan of a large table). Runs one count job,
    of ``bound`` when given: a cheaper DataFrame with at least as many rows
    (the keys alone, without wide columns). Beyond the bound the plan is left
    as it is, so both sides are shuffled and adaptive execution splits
    skewed keys.
    """
    counted = df if bound is None else bound
    return F.broadcast(df) if counted.count() <= max_rows else df


def member_filter(df: DataFrame, dim: DataFrame, on: str = "region",
                  keep: bool = True) -> DataFrame:
    """Rows whose label is (``keep``) or is not a member of the dimension."""
    keys = dim.select(on)
    return df.join(keys, on=on, how="left_semi" if keep else "left_anti")


def attribute_lookup(df: DataFrame, dim: DataFrame, on: str = "region",
                     cols: Iterable[str] = ("code", "population")) -> DataFrame:
    """Attach dimension attributes; NULL where the label is unknown."""
    return df.join(dim.select(on, *cols), on=on, how="left")


def drill_across(dim: DataFrame, slices: Iterable[DataFrame], on: str = "region") -> DataFrame:
    """Join already pivoted slices to the dimension; a label missing from any is dropped."""
    out = dim
    for piece in slices:
        out = out.join(piece, on=on, how="inner")
    return out


def complete_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(subset=list(cols))


def melt_series(df: DataFrame, ids: Iterable[str], cols: Mapping[str, str],
                name: str = "series", value: str = "value") -> DataFrame:
    """Wide to long, one row per id and series; NULL values stay as rows.

    ``cols`` maps series name to source column.
    """
    ids = list(ids)
    renamed = df.select(*ids, *[F.col(src).alias(series) for series, src in cols.items()])
    return renamed.unpivot(ids, list(cols), name, value)


def append_sheets(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union of frames with different column sets; duplicates are kept."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

"""Repair of labels that match no member of the dimension exactly.

Labels and candidates are compared folded: case, punctuation, white space and
the spelling of umlauts don't matter. Those within two typing errors of each other
are found through an index of deletion variants: two texts that close have a
variant in common when up to two characters are left out of each. So only texts
that share a variant meet, and the exact distance decides.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MAX_DISTANCE = 2
UMLAUTS = str.maketrans({"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"})


def fold_text(text: str) -> str:
    """Composed characters in lower case, umlauts spelled out, one space between runs of letters and digits."""
    lowered = unicodedata.normalize("NFC", text).lower().translate(UMLAUTS)
    return " ".join(re.findall(r"[^\W_]+", lowered))


@F.pandas_udf(StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text)


def _without(text: Column, position: Column) -> Column:
    """The text without the character at a position counted from 1; at 0 the whole text."""
    return F.concat(text.substr(F.lit(1), position - 1), text.substr(position + 1, F.length(text)))


def _variants(texts: DataFrame, column: str) -> DataFrame:
    """Hashes of all variants of the texts in ``column`` with up to two characters left out.

    The second character lies before the first, so each pair is left out once. A few texts have
    very many variants, so they are dealt over all tasks first.
    """
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = texts.select(column).repartition(tasks).select(column, F.explode(F.sequence(F.lit(0), F.length(column))).alias("i"))
    second = first.select(column, "i", F.explode(F.sequence(F.lit(0), F.greatest(F.col("i") - 1, F.lit(0)))).alias("j"))
    return second.select(column, F.xxhash64(_without(_without(F.col(column), F.col("i")), F.col("j"))).alias("variant"))


def close_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of texts within ``MAX_DISTANCE`` edits: ``text, candidate, distance``.

    ``left`` has distinct texts in a column ``text``, ``right`` in a column ``candidate``. A text whose
    length no candidate comes near is left out before variants are built, so very long
    texts cost nothing. The variants are sorted and merged: Spark takes them for as
    small as their texts and would otherwise broadcast them, held whole by every executor.
    """
    lengths = right.select(F.explode(F.sequence(F.length("candidate") - MAX_DISTANCE, F.length("candidate") + MAX_DISTANCE)).alias("n")).distinct()
    near = left.withColumn("n", F.length("text")).join(lengths, "n", "left_semi")
    pairs = _variants(near, "text").hint("merge").join(_variants(right, "candidate"), "variant")
    return (pairs.select("text", "candidate", F.levenshtein("text", "candidate", MAX_DISTANCE).alias("distance"))
            .where(F.col("distance") >= 0).distinct())


def repair_labels(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    """``labels`` with the intended candidate: ``distance, n_candidates, region, code``.

    ``labels`` has a column ``label`` and any others, ``candidates`` has ``region`` and ``code``. The closest
    candidates within two edits count; ``region`` and ``code`` are given when there is only one. A
    label without any has distance NULL and ``n_candidates`` 0.
    """
    wanted = labels.withColumn("text", _folded("label"))
    known = (candidates.select("region", "code", _folded("region").alias("candidate")).groupBy("candidate")
             .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("region", "code")).alias("only")))
    # Most labels differ from their region in case or punctuation only; equal texts need no variants.
    texts = wanted.select("text").distinct().join(known, F.col("text") == F.col("candidate"), "left")
    same = texts.where("candidate is not null").select("text", F.struct(F.lit(0).alias("distance"), F.col("n").alias("n_candidates"), "only").alias("near"))
    pairs = close_texts(texts.where("candidate is null").select("text"), known.select("candidate")).join(known, "candidate")
    per_text = pairs.groupBy("text", "distance").agg(F.sum("n").alias("n_candidates"), F.max("only").alias("only"))
    nearest = per_text.groupBy("text").agg(F.min(F.struct("distance", "n_candidates", "only")).alias("near"))
    single = F.when(F.col("near.n_candidates") == 1, F.col("near.only"))
    return wanted.join(same.unionByName(nearest), "text", "left").select(
        *labels.columns, F.col("near.distance").alias("distance"),
        F.coalesce("near.n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
        single["region"].alias("region"), single["code"].alias("code"))

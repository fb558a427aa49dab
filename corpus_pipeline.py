"""A training corpus from raw documents: filtered, deduplicated, decontaminated and encoded.

Each stage reads what the one before kept. All but the last return the columns of
the documents table. ``run`` writes every stage's result as Parquet in the shared
work folder and reads it back, so a lost executor never costs more than one stage.
Stages that drop documents tell rows apart by a hash of all columns, so rows without an
id or with the same one are documents of their own. They store the hashes of what
goes, which is little, and leave it out where the table is read, instead of moving all texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystats.llm import byte_bpe, decontamination, language, line_dedup, simhash
from tidystats.session import work_dir
from tidystats.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Rows that Spark hands to Python at a time. Documents are long, and both sides hold a batch whole.
BATCH_ROWS = 1000


def _in_small_batches(stage: Stage) -> Stage:
    """The stage in a session that hands ``BATCH_ROWS`` documents at a time to Python."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a hash of each row, in a column whose name they don't have."""
    name = "row_key"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, F.xxhash64(*[docs[c] for c in docs.columns])), name


def _stored_keys(keys: DataFrame, name: str) -> DataFrame:
    """A table of hashes, stored so that Spark knows its size and can send a small one to the documents."""
    path = work_dir(keys.sparkSession, "corpus_keys")
    keys.toDF(name).distinct().write.parquet(path)
    return keys.sparkSession.read.schema(f"`{name}` long").parquet(path)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a known language, judged by text, label and source."""
    rows, key = _keyed(docs)
    source = F.col("source").cast("string")
    evidence = rows.select(F.col(key).alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                           F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
                           source.alias("site"), source.alias("host"))
    found = language.identify(evidence, language.train(docs))
    return rows.join(_stored_keys(found.where("language is null").select("id"), key), key, "left_anti").drop(key)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that at least three documents share from all but the one with the largest id.

    Rows that share this id all keep the line; no row goes.
    """
    kept = line_dedup.without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of each set of equal rows."""
    rows, key = _keyed(docs)
    groups = simhash.near_duplicates(rows, words=3, max_distance=2, id_col=key).checkpoint()
    others = _stored_keys(groups.where("doc_id != component_id").select("doc_id"), key)
    repeated = _stored_keys(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), key)
    kept = rows.join(others, key, "left_anti")
    return (kept.join(repeated, key, "left_anti").unionByName(kept.join(repeated, key, "left_semi").dropDuplicates([key])).drop(key))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ten words from the benchmark.

    Shorter items have no such passage. They may be common words, so they drop nothing.
    """
    rows, key = _keyed(docs)
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark")).where(
        F.size(decontamination.words_of(F.col("text"))) >= 10)
    found = decontamination.contamination(rows, benchmark, id_col=key)
    return rows.join(_stored_keys(found.where("n_hit > 0").select("doc_id"), key), key, "left_anti").drop(key)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left: ``doc_id, ids, n_tokens, text``, the text as decoded from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [(name, _in_small_batches(stage)) for name, stage in (
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("encoding", encode_documents),
)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

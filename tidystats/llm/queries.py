"""The corpus operators applied to a folder of tables, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystats.llm import (byte_bpe, decontamination, language, line_dedup, prefix_trie, quality, ranked_search,
                           secret_scan, simhash, sketches, substring_dedup, token_counts, url_filter)
from tidystats.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer_file(folder: str | None, name: str) -> bytes:
    """A vocabulary file, read once where the query is built and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, with trigrams learned from the labelled documents."""
    model = language.train(_table(spark, tables_dir, "documents"))
    return language.identify(language.page_evidence(_table(spark, tables_dir, "pages")), model).select(
        F.col("id").alias("page_id"), "language", "probability")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that at least three of them share, as counts and a digest."""
    found = line_dedup.dedup_lines(_table(spark, tables_dir, "documents"), min_chars=20, min_docs=3)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    definition = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json").decode()
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), definition, limit=1024)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where all of them are."""
    docs = _table(spark, tables_dir, "documents")
    ratios = secret_scan.log_ratios(secret_scan.labelled_strings(docs, rows=20_000))
    places = F.transform("spans", lambda s: s.dropFields("value")).alias("spans")
    # Checkpointed, or each column below would search the texts again; without the secrets themselves.
    found = secret_scan.secret_spans(docs, ratios).select("doc_id", places).checkpoint()

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *map(count, secret_scan.FORMS), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are."""
    texts = sketches.edited_documents(_table(spark, tables_dir, "documents"))
    found = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                         sketches.sketch(F.col("text")).alias("own"), sketches.sketch(F.col("edited")).alias("edited"),
                         "next_sketch")
    return found.select("doc_id", "n_chars", "edited_sha256", sketches.encoded(F.col("own")).alias("fingerprint"),
                        sketches.encoded(F.col("edited")).alias("edited_fingerprint"),
                        sketches.resemblance(F.col("own"), F.col("edited")).alias("near_edited"),
                        sketches.resemblance(F.col("own"), F.col("next_sketch")).alias("near_next"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: SimHash of three words, two bits apart at most."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document, learned from two thirds of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scores = quality.quality_scores(_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of ten words from the benchmark."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    ranks = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    found = byte_bpe.decode(byte_bpe.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_spans_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without any string of 200 bytes that occurs twice, as counts and a digest."""
    found = substring_dedup.dedup_substrings(_table(spark, tables_dir, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Hosts and starts of paths that are decided by hand.
URL_RULES = {"org/": url_filter.ALLOW, "example.org/es/": url_filter.BLOCK, "example.org/en/1": url_filter.BLOCK,
             "com/fr/": url_filter.ALLOW, "com/de/": url_filter.BLOCK}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every web page by its URL: written rules first, then rules mined from what these decide."""
    return url_filter.filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best by its words."""
    return ranked_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), top=10)


def shared_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations, rebuilt so that those of one family of 20 share openings."""
    turns = prefix_trie.ordered_turns(_table(spark, tables_dir, "conversations"), "conv_id", "turn", "role", "text")
    return prefix_trie.prefix_trie(prefix_trie.with_borrowed_openings(turns, family=20))

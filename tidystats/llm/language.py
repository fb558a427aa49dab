"""Language identification from several kinds of evidence.

Character trigrams say how likely a text is in each language. Where a page declares
a language, how its address ends, and which languages its host and site otherwise
have, are further evidence. All of it is combined by Bayes' rule. The shares of
hosts, sites and address endings come from grouped counts over all rows; a host
with few pages leans on its site, and a site with few on the whole table.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystats.llm.texts import map_slices, text_column

_BUCKETS = 1 << 16
#: Neighbouring trigrams repeat each other, so each counts for less than one observation.
_TRIGRAM_WEIGHT = 0.2


class TrigramModel(NamedTuple):
    """Log-probabilities of hashed trigrams: one row for each language, the last for none of them."""

    languages: list[str]
    table: np.ndarray


def _trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of a text in lower case, its words parted by one space."""
    raw = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8).astype(np.uint32)
    return (raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(16)


def train(texts: DataFrame, lang_col: str = "lang", text_col: str = "text") -> TrigramModel:
    """Learn from all texts with a language label. The driver gets one row for each
    language and trigram bucket."""
    labelled = texts.select(texts[lang_col].cast("string").alias("lang"), text_column(texts, text_col).alias("text")
                            ).where("lang is not null")

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        grams: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
            grams.setdefault(lang, []).append(_trigrams(text))
        counted = {lang: np.bincount(np.concatenate(held), minlength=_BUCKETS) for lang, held in grams.items()}
        found = np.concatenate([np.empty(0, np.int64), *map(np.flatnonzero, counted.values())])
        names = [lang for lang, held in counted.items() for _ in range(np.count_nonzero(held))]
        n = np.concatenate([np.empty(0, np.int64), *(held[held > 0] for held in counted.values())])
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.int32()),
                                           pa.array(n, pa.int64())], ["lang", "bucket", "n"])

    rows = (map_slices(labelled, count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    languages = sorted(set(rows["lang"]))
    counts = np.full((len(languages) + 1, _BUCKETS), 0.5)
    counts[[languages.index(lang) for lang in rows["lang"]], rows["bucket"]] += rows["n"]
    # With as many counts in every bucket, the last row is a text of no language.
    return TrigramModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def page_evidence(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """What a web page tells about its language: ``id, text, declared, suffix, site, host``.

    ``text`` is the page without scripts, styles and tags. ``declared`` is the main
    part of the language in the ``html`` tag. ``suffix`` is the end of the host's
    name, ``site`` its last two parts. What a page does not have is NULL.
    """
    html = text_column(pages, html_col)
    host = F.nullif(F.lower(F.regexp_extract(pages[url_col].cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)),
                    F.lit(""))
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([A-Za-z]+)""", 1))
    return pages.select(
        pages[id_col].cast("long").alias("id"),
        F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<[^>]*>", " ").alias("text"),
        F.nullif(declared, F.lit("")).alias("declared"), F.substring_index(host, ".", -1).alias("suffix"),
        F.substring_index(host, ".", -2).alias("site"), host.alias("host"))


def _shares(counts: Column, own: Column, parent: Column, weight: float) -> Column:
    """Shares of languages among counted rows, without the row itself, pulled towards ``parent``."""
    rest = F.zip_with(counts, own, lambda n, mine: n - mine)
    total = F.aggregate(rest, F.lit(0.0), lambda held, n: held + n)
    return F.zip_with(rest, parent, lambda n, share: (n + weight * share) / (total + weight))


def identify(evidence: DataFrame, model: TrigramModel, trust: float = 0.9, smoothing: float = 10.0,
             min_probability: float = 0.5) -> DataFrame:
    """The language of every row: ``id, language, probability``.

    ``evidence`` has the columns that ``page_evidence`` gives; a NULL among them is
    no evidence. A declaration is taken to be right with probability ``trust``.
    Shares are smoothed as if ``smoothing`` more rows had the shares of the level
    above. ``language`` is NULL if the text has no letters, fits no language better
    than chance, or the best language is less likely than ``min_probability``.
    Repeated rows each give a row.
    """
    languages = model.languages
    if not languages:
        return evidence.select("id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"))

    def likelihoods(part: pa.RecordBatch) -> pa.RecordBatch:
        sums = [(_TRIGRAM_WEIGHT * model.table[:, _trigrams(text)].sum(axis=1, dtype=np.float64)).tolist()
                if any(map(str.isalpha, text)) else None for text in part["text"].to_pylist()]
        return pa.RecordBatch.from_arrays([*part.drop_columns(["text"]).columns, pa.array(sums, pa.list_(pa.float64()))],
                                          ["id", "declared", "suffix", "site", "host", "fit"])

    said = F.array(*[F.when(F.col("declared") == lang, log(trust)).when(
        F.col("declared").isin(languages), log((1 - trust) / len(languages))).otherwise(0.0) for lang in languages])
    fit = F.zip_with(F.slice("fit", 1, len(languages)), said, lambda a, b: a + b)
    keys = [F.coalesce(name, F.lit("")).alias(name) for name in ("suffix", "site", "host")]
    scored = map_slices(evidence.select("id", "text", "declared", "suffix", "site", "host"), likelihoods,
                        "id long, declared string, suffix string, site string, host string, fit array<double>")
    # Each row votes for the language that its own text and declaration favour.
    voted = (scored.select("id", *keys, fit.alias("own"), (F.array_max(F.slice("fit", 1, len(languages)))
                                                            > F.element_at("fit", -1)).alias("known"))
             .withColumn("vote", F.transform("own", lambda x: (F.col("known") & (x == F.array_max("own"))).cast("double")))
             .withColumn("vote", F.coalesce("vote", F.lit([0.0] * len(languages)))).checkpoint())

    def counted(rows: DataFrame, *by: str, of: str = "vote") -> DataFrame:
        sums = F.array(*[F.sum(F.element_at(of, i + 1)) for i in range(len(languages))])
        return rows.groupBy(*by).agg(sums.alias(f"by_{by[-1]}" if by else "all"))

    hosts = counted(voted, "suffix", "site", "host").checkpoint()
    sites = counted(hosts, "site", of="by_host")
    suffixes = counted(hosts, "suffix", of="by_host")
    overall = np.array(counted(hosts, of="by_host").first()["all"] or [0.0] * len(languages), float) + 1
    shares = F.lit((overall / overall.sum()).tolist())
    levels = hosts.join(sites, "site").join(suffixes, "suffix")
    known = voted.join(levels, ["suffix", "site", "host"])
    site = _shares(F.col("by_site"), F.col("vote"), shares, smoothing)
    ending = _shares(F.col("by_suffix"), F.col("vote"), shares, smoothing)
    # The ending counts as evidence of its own: how much it shifts the shares of the whole table.
    shift = F.zip_with(ending, shares, lambda a, b: F.log(a / b))
    prior = F.transform(_shares(F.col("by_host"), F.col("vote"), site, smoothing), lambda share: F.log(share))
    whole = known.select("id", "known", F.zip_with(F.zip_with("own", prior, lambda a, b: a + b), shift,
                                                   lambda a, b: a + b).alias("score"))
    best = F.array_max("score")
    chance = 1 / F.aggregate("score", F.lit(0.0), lambda held, x: held + F.exp(x - best))
    named = F.element_at(F.lit(languages), F.array_position("score", best).cast("int"))
    sure = F.col("known") & (F.col("probability") >= min_probability)
    return (whole.select("id", "known", F.coalesce(chance, F.lit(0.0)).alias("probability"), named.alias("language"))
            .select("id", F.when(sure, F.col("language")).alias("language"), "probability"))

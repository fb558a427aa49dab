"""URL filtering by written rules and by association rules mined from labelled URLs.

A written rule is a host and the start of a path. It fits the host and all its
subdomains, and the longest fitting rule decides. For all other URLs, frequent
combinations of URL tokens are mined from labelled URLs with FP-growth. Those that
point to one label with enough confidence are looked up by an inverted index: each
mined rule is filed under its rarest token, so a URL meets only rules that share
that token with it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty when there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the written rules (``host/path``) that fits; NULL when none does."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def tokens_of(url: Column) -> Column:
    """The distinct words of a URL, marked as part of the host (``h:``), path (``p:``) or query (``q:``)."""
    def words(mark: str, text: Column) -> Column:
        found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
        return F.transform(found, lambda word: F.concat(F.lit(mark), word))

    query = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^?#]*\?([^#]*)", 1), F.lit(""))
    return F.array_distinct(F.concat(words("h:", host_of(url)), words("p:", path_of(url)), words("q:", query)))


def mine_rules(labelled: DataFrame, min_support: float = 0.005, min_count: int = 5,
               min_confidence: float = 0.8) -> DataFrame:
    """Token combinations that point to a label: ``anchor, tokens, label, confidence, support``.

    ``labelled`` has ``url`` and ``label`` (``allow`` or ``block``). Repeated rows
    count once, and rows without a URL or label not at all. A combination needs a share of
    ``min_support`` of the URLs and ``min_count`` of them. Tokens that stand in exactly the
    same URLs are mined as one item, or each of their subsets would be a rule of
    its own, and those in all URLs tell nothing. No labelled URLs give no rules.
    """
    urls = (labelled.select(F.col("url").cast("string").alias("url"), "label").where("url is not null")
            .where(F.col("label").isin(ALLOW, BLOCK)).distinct())
    n_urls = max(1, urls.count())
    least = max(min_count, min_support * n_urls)
    rows = urls.select(F.xxhash64("url", "label").alias("row"), "label", F.explode(tokens_of(F.col("url"))).alias("token"))
    frequent = rows.groupBy("token").agg(F.count("*").alias("n"), F.sum(F.col("row").cast("decimal(38,0)")).alias("places")
                                         ).where((F.col("n") >= least) & (F.col("n") < n_urls))
    items = frequent.groupBy("n", "places").agg(F.min("token").alias("item"), F.sort_array(F.collect_list("token")).alias("tokens"))
    baskets = (rows.join(items, rows["token"] == items["item"]).groupBy("row", "label").agg(F.collect_list("item").alias("found"))
               .select(F.concat("found", F.array("label")).alias("items")))
    mined = FPGrowth(itemsCol="items", minSupport=min(1.0, least / n_urls), minConfidence=min_confidence).fit(baskets)
    rules = (mined.associationRules.where(F.element_at("consequent", 1).isin(ALLOW, BLOCK))
             .select("antecedent", F.element_at("consequent", 1).alias("label"), "confidence", "support",
                     F.explode("antecedent").alias("item")))
    return (rules.join(items, "item").groupBy("antecedent", "label", "confidence", "support")
            .agg(F.min_by("item", F.struct("n", "item")).alias("anchor"), F.flatten(F.collect_list("tokens")).alias("tokens"))
            .select("anchor", "tokens", "label", "confidence", "support"))


def judge(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The mined verdict of each distinct URL that a rule fits: ``url, label``.

    Of the fitting rules the most confident decides, then the one with more
    tokens, then the better supported; ``block`` wins a tie.
    """
    found = urls.select(F.col("url").cast("string").alias("url")).where("url is not null").distinct()
    words = found.select("url", tokens_of(F.col("url")).alias("own")).select("url", "own", F.explode("own").alias("anchor"))
    fitting = words.join(rules, "anchor").where(F.size(F.array_except("tokens", "own")) == 0)
    weight = F.struct("confidence", F.size("tokens"), "support", "label")
    return fitting.groupBy("url").agg(F.max_by("label", weight).alias("label"))


def filter_urls(pages: DataFrame, written: Mapping[str, str], id_col: str = "page_id", url_col: str = "url",
                **mining: float) -> DataFrame:
    """Every row of ``pages`` with its verdict: the id, ``host, path, rule, verdict``.

    ``written`` maps rules such as ``example.org/en/`` to ``allow`` or ``block``. The URLs
    they decide are the labelled ones that rules for the others are mined from.
    A URL that no rule fits is allowed, as is a row without a URL. Repeated
    rows and ids stay as they are, and an empty table gives an empty result.
    ``mining`` goes to :func:`mine_rules`.
    """
    url = F.col("url")
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"))
    parted = rows.select("id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = parted.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), written))
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(label)) for rule, label in written.items()],
                         F.lit(None).cast("string"))
    decided = ruled.withColumn("label", verdict)
    mined = judge(decided.where("label is null"), mine_rules(decided.where("label is not null"), **mining))
    return decided.join(mined.withColumnRenamed("label", "mined"), "url", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("label", "mined", F.lit(ALLOW)).alias("verdict"))

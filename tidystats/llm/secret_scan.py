"""Secrets in texts: known forms, and strings that look random.

Known forms are patterns. Beyond them, two Markov models of characters are
learned from labelled samples, one of random strings and one of ordinary
identifiers. A long string is suspicious if the first model explains it much
better than the second. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystats.llm.texts import bind, id_and_text

#: Known forms in the order in which spans with one start are listed: pattern, least length, group measured.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 1),
    "access": (r"AKIA[A-Z0-9]+", 16, 0),
    "hex": (r"[0-9a-f]{32,}", 32, 0),
}
#: The kind of spans that only the character models find; listed after the known forms.
RANDOM = "random"
_CHARS = "A-Za-z0-9+/_=-"
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
_RUN = 512  # running sums appended to one array before the next is begun


def runs(least: int) -> str:
    """Pattern of whole runs of at least ``least`` characters that keys and identifiers are made of."""
    return f"(?<![{_CHARS}])[{_CHARS}]{{{least},}}+"


def running_sums(numbers: Column) -> Column:
    """0 and the sum after each number.

    An array is copied for each element appended to it, so the sums are held in short ones.
    """
    def step(held: Column, number: Column) -> Column:
        following = F.array(F.element_at(held["last"], -1) + number)
        full = F.size(held["last"]) >= _RUN
        return F.struct(F.when(full, F.concat(held["done"], F.array(held["last"]))).otherwise(held["done"]).alias("done"),
                        F.when(full, following).otherwise(F.concat(held["last"], following)).alias("last"))

    return F.aggregate(numbers, F.struct(F.array().cast("array<array<int>>").alias("done"), F.array(F.lit(0)).alias("last")),
                       step, lambda held: F.flatten(F.concat(held["done"], F.array(held["last"]))))


def spans(text: Column, kind: str, rank: int, pattern: str, least: int = 0, group: int = 0) -> Column:
    """Leftmost matches, one after another, as structs ``start, rank, end, kind, value``.

    Positions count characters from 0, the end exclusive. ``value`` is the given
    group of the pattern. Matches whose value is shorter than ``least`` are dropped.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    steps = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("gap"),
                         whole.alias("match"), values.alias("value"))

    def placed(found: Column) -> Column:
        sizes = F.transform(found, lambda m: F.length(m["gap"]) + F.length(m["match"]))
        return bind(running_sums(sizes), lambda ends: F.transform(found, lambda m, i: F.struct(
            (F.get(ends, i) + F.length(m["gap"])).alias("start"), F.lit(rank).alias("rank"), F.get(ends, i + 1).alias("end"),
            F.lit(kind).alias("kind"), m["value"].alias("value"))))

    return F.when(text.rlike(pattern), F.filter(bind(steps, placed), lambda s: F.length(s["value"]) >= least)).otherwise(
        F.array().cast(_SPANS))


def overlaps(span: Column, others: Column) -> Column:
    """Whether a span overlaps any of ``others``, which are in order and apart from each other."""
    # Halving steps find how many of the others end before the span begins.
    steps = F.sequence(F.floor(F.log2(F.size(others))).cast("int"), F.lit(0), F.lit(-1))
    before = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get(others, n + F.call_function("shiftleft", F.lit(1), step) - 1)["end"] <= span["start"],
        n + F.call_function("shiftleft", F.lit(1), step)).otherwise(n))
    return (F.size(others) > 0) & F.coalesce(F.get(others, before)["start"] < span["end"], F.lit(False))


def known_spans(text: Column) -> Column:
    """Spans of all known forms by start, then in the order of ``FORMS``."""
    return F.array_sort(F.concat(*(spans(text, kind, rank, *form) for rank, (kind, form) in enumerate(FORMS.items()))))


def labelled_strings(docs: DataFrame, rows: int, id_col: str = "doc_id", text_col: str = "text",
                     least: int = 8) -> DataFrame:
    """Samples to learn from: ``value, is_random``.

    Values of known secrets are labelled random, other runs of ``least``
    characters or more ordinary. They come from about ``rows`` documents, chosen
    by a hash of their id.
    """
    texts = id_and_text(docs, id_col, text_col)
    share = min(1.0, rows / max(1, texts.count()))
    some = texts.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000))
    secret = some.select(F.explode(known_spans(F.col("text"))["value"]).alias("value"), F.lit(True).alias("is_random"))
    rest = F.col("text")
    for pattern, _, _ in FORMS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    ordinary = some.select(F.explode(F.regexp_extract_all(rest, F.lit(runs(least)), F.lit(0))), F.lit(False))
    return secret.union(ordinary)


def log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of ASCII characters, by 128 times the first plus the second, how much likelier it is in random strings.

    The value is the difference of the logarithms of both transition
    probabilities. Where a character was rarely followed by anything, they lean on
    how frequent the next character is at all. Only one row for each pair that occurs
    comes to the driver.
    """
    letter = F.split("value", "")
    pairs = samples.where(F.length("value") > 1).select("is_random", F.explode(bind(letter, lambda chars: F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda at: F.concat(F.get(chars, at - 1), F.get(chars, at))))).alias("pair"))
    counts = (pairs.groupBy(F.ascii("pair").alias("a"), F.ascii(F.substring("pair", 2, 1)).alias("b"))
              .agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
              .where("a < 128 and b < 128").collect())
    letters = sorted({row[side] for row in counts for side in ("a", "b")})

    def model(label: str) -> dict[tuple[int, int], float]:
        seen = {(row["a"], row["b"]): row[label] for row in counts}
        total = sum(seen.values()) + len(letters)
        share = {b: (sum(seen.get((a, b), 0) for a in letters) + 1) / total for b in letters}
        after = {a: sum(seen.get((a, b), 0) for b in letters) for a in letters}
        lean = 10
        return {(a, b): log((seen.get((a, b), 0) + lean * share[b]) / (after[a] + lean)) for a in letters for b in letters}

    random, ordinary = model("random"), model("ordinary")
    out = [0.0] * (128 * 128)
    for a, b in random:
        out[a * 128 + b] = random[a, b] - ordinary[a, b]
    return out


def randomness(value: Column, ratios: Sequence[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs; above 0 it looks random."""
    table = F.split(F.lit(" ".join(f"{ratio:.4f}" for ratio in ratios)), " ").cast("array<double>")

    def total(codes: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
                           lambda held, at: held + F.get(table, F.get(codes, at - 1) * 128 + F.get(codes, at)))

    # Split once: looking up the n-th character of a string walks there from its start.
    return bind(F.transform(F.split(value, ""), F.ascii), total) / (F.length(value) - 1)


def secret_spans(docs: DataFrame, ratios: Sequence[float], threshold: float = 0.5, least: int = 20,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text: ``doc_id, spans``, each span a struct ``start, rank, end, kind, value``.

    Known forms are always listed. Runs of ``least`` characters or more whose
    mean log-likelihood ratio is above ``threshold`` are added as ``random``
    unless they overlap a known one. A NULL or empty text has no spans; repeated
    rows each give a row; other columns are ignored.
    """
    rows = id_and_text(docs, id_col, text_col)

    def with_runs(known: Column) -> Column:
        def apart(found: Column, kind: str) -> Column:
            return bind(F.filter(known, lambda s: s["kind"] == kind),
                        lambda others: F.filter(found, lambda run: ~overlaps(run, others)))

        added = spans(F.col("text"), RANDOM, len(FORMS), runs(least))
        for kind in FORMS:
            added = apart(added, kind)
        return F.array_sort(F.concat(known, F.filter(added, lambda run: randomness(run["value"], ratios) > threshold)))

    return rows.select(F.col("id").alias("doc_id"), bind(known_spans(F.col("text")), with_runs).alias("spans"))

"""Quality rules: plain counts per document, and a likelihood ratio between
trusted text and the whole corpus.

The ratio follows importance-weighted data selection: words and pairs of
neighbouring words are hashed into a fixed number of bins. One multinomial over
the bins is counted over trusted documents and one over all documents, and a text
scores the mean of ``log(trusted / all)`` over its words and pairs. Text that reads
like trusted text scores about 0; text made of words, or of sequences of words,
that trusted documents hardly hold scores far below. Both multinomials are as
large as the number of bins, whatever the corpus holds. Only built-in functions
run, in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.llm.tables import WORD, let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
PRIOR = 10


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return F.coalesce(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long")


def window_hashes(hashes: Column) -> Column:
    """A hash per window of five words, from the words' hashes."""
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))


def covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs at least twice.

    Sorted by hash, equal windows are neighbours. The covered words are then
    the steps between the starts of repeated windows, five at most each."""

    def sorted_starts(p: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(p, i)["h"] == x["h"], F.lit(False))
        again = F.filter(p, lambda x, i: same(x, i + 1) | F.when(i > 0, same(x, i - 1)).otherwise(False))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def steps(starts: Column) -> Column:
        step = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(step, F.lit(0), lambda total, x: total + x)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(let(pairs, sorted_starts), steps)


def pair_hashes(hashes: Column) -> Column:
    """A hash per pair of neighbouring words, from the words' hashes."""
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, F.get(hashes, i + 1)))


def bin_of(feature: Column, count: int) -> Column:
    return F.pmod(feature, F.lit(count)).cast("int")


def bin_weights(docs: DataFrame, trusted: DataFrame, count: int, most_trusted: int) -> list[float]:
    """``log(trusted / all)`` per bin. Each bin gets ``PRIOR`` more features, as
    often trusted as features are on the whole, so that rare ones weigh about 0.

    ``trusted`` holds the ``doc_id`` of trusted documents; at most
    ``most_trusted`` of them, the first in hash order, are learned from.
    Without any, every weight is 0 and the ratio rejects nothing."""
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    marks = ids.orderBy(F.xxhash64("doc_id")).limit(most_trusted).withColumn("good", F.lit(1))
    tagged = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id", "left")
    hashed = F.transform(words(F.col("text")), lambda x: F.xxhash64(x))
    features = let(hashed, lambda h: F.concat(h, pair_hashes(h)))
    found = tagged.select("good", F.explode(features).alias("feature"))
    counts = found.groupBy(bin_of(F.col("feature"), count).alias("bin")).agg(F.count("*").alias("every"), F.count("good").alias("good"))
    rows = counts.collect()
    every, good = (sum(row[c] for row in rows) for c in ("every", "good"))
    out = [0.0] * count
    for row in rows if good else ():
        out[row["bin"]] = math.log((row["good"] * every / good + PRIOR) / (row["every"] + PRIOR))
    return out


def rate(
    docs: DataFrame,
    trusted: DataFrame,
    bins: int = 65_536,
    least_ratio: float = -0.2,
    least_words: int = 10,
    most_repeated: int = 20,
    most_trusted: int = 50_000,
) -> DataFrame:
    """All documents with their counts and verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ``least_words`` words, or
    more than ``most_repeated`` percent of them in repeated windows), ``ratio``
    (the mean log-likelihood ratio) and ``kept`` (not ``base_failed``, and
    ``ratio`` at least ``least_ratio``). Columns of these names in the input
    are replaced. A null or empty text has no words and is not kept. Repeated
    rows are rated alike, and an empty table gives an empty result.
    """
    weights = bin_weights(docs, trusted, bins, most_trusted)
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept")
    own = [c for c in docs.columns if c not in added]
    text, w, h, p, g = (F.col(c) for c in ("text", "_words", "_hashes", "_pairs", "_windows"))
    # Arrays that later steps use more than once are columns of their own, so
    # that each is computed once per row.
    hashed = docs.select(*[F.col(f"`{c}`") for c in own], words(text).alias("_words"))
    hashed = hashed.withColumn("_hashes", F.transform(w, lambda x: F.xxhash64(x)))
    hashed = hashed.withColumns({"_pairs": pair_hashes(h), "_windows": window_hashes(h)})
    total = lambda features: F.aggregate(features, F.lit(0.0), lambda acc, x: acc + F.get(table, bin_of(x, bins)))
    # Spark moves no filter below a step that numbers rows. A filter on the
    # verdict would otherwise take all of these expressions with it.
    once = lambda value: F.when(F.monotonically_increasing_id() >= 0, value)
    counted = hashed.select(
        *[F.col(f"`{c}`") for c in own],
        once(F.size(w).cast("long")).alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.coalesce(F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")), F.lit(0)).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        F.when(F.size(F.array_distinct(g)) < F.size(g), covered_words(g)).otherwise(0).cast("long").alias("n_repeat_words"),
        F.when(F.size(w) > 0, (total(h) + total(p)) / (F.size(h) + F.size(p))).otherwise(0.0).alias("ratio"),
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= least_ratio))

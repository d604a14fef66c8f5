"""Mixing a corpus's sources to target weights.

Every source gets a budget of words. Its documents are put in a random order
by a keyed hash of their id, and the mix takes them from the front until the
budget is spent, going through the source again where the budget is larger
than the source. Documents never move for this: the hash range is cut into
slots, word totals per slot give the running sums, and only the slot in which
a budget ends is looked at document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflow.llm.tables import WORD, settled, small_side

SLOT_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_repeats: float) -> DataFrame:
    """Word budget of each source.

    ``sizes`` has one row per source (``mix_source``, ``source_size``).
    Sources in code point order, null last, weigh ``weights`` in turn and
    divide ``share`` times all words by weight. No budget exceeds
    ``max_repeats`` times its source; what is above is shared again among the
    others. The level at which this settles is found in one pass over the
    sources sorted by how soon they fill up.
    """
    by_name = Window.orderBy(F.col("mix_source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    ranked = ranked.withColumn("most", max_repeats * F.col("source_size"))
    fills = Window.orderBy(F.col("most") / F.col("weight"), F.col("mix_source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    rest = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = ranked.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(every)
    return levels.select(
        "mix_source",
        "source_size",
        F.coalesce(F.least(F.col("most"), open_level * F.col("weight")), F.col("most")).alias("target"),
    )


def plan_mix(
    docs: DataFrame,
    weights: list[float] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: str = "mix",
) -> DataFrame:
    """How much of each source the mix takes: one row per source with
    ``mix_source``, ``source_size``, ``target``, ``repeats`` (whole passes over
    the source) and ``cut`` (in the last pass, documents whose
    :func:`mix_key` is at most this; null for none)."""
    sized = docs.select(
        F.col("source").alias("mix_source"),
        mix_key(F.col("doc_id"), seed).alias("key"),
        word_count(F.col("text")).alias("size"),
    )
    slot = F.shiftrightunsigned("key", 63 - SLOT_BITS)
    slots = settled(sized.groupBy("mix_source", slot.alias("slot")).agg(F.sum("size").alias("words")))
    sources = slots.groupBy("mix_source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, list(weights), share, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("repeats", repeats.cast("long"))
    targets = settled(targets.withColumn("left_over", F.col("target") - F.col("repeats") * F.col("source_size")))
    # The slot in which each source's last pass ends, and the words before it.
    running = Window.partitionBy("mix_source").orderBy("slot")
    sums = slots.withColumn("upto", F.sum("words").over(running)).withColumn("start", F.col("upto") - F.col("words"))
    same = F.col("s.mix_source").eqNullSafe(F.col("t.mix_source"))
    ends = (
        sums.alias("s")
        .join(small_side(targets).alias("t"), same)
        .where((F.col("start") < F.col("left_over")) & (F.col("left_over") <= F.col("upto")))
        .select("s.mix_source", "slot", "start", "left_over")
    )
    ends = settled(ends)
    # Document by document inside those slots: a document is in when at least
    # half of it lies before the end of the budget.
    narrow = docs.select(F.col("source").alias("mix_source"), mix_key(F.col("doc_id"), seed).alias("key"), "text")
    at_end = narrow.alias("d").join(
        small_side(ends).alias("e"),
        F.col("d.mix_source").eqNullSafe(F.col("e.mix_source")) & (F.shiftrightunsigned("d.key", 63 - SLOT_BITS) == F.col("e.slot")),
    )
    at_end = at_end.select("e.mix_source", "e.start", "e.left_over", "d.key", word_count(F.col("d.text")).alias("size"))
    by_key = at_end.groupBy("mix_source", "start", "left_over", "key").agg(F.sum("size").alias("size"))
    upto = F.col("start") + F.sum("size").over(Window.partitionBy("mix_source").orderBy("key"))
    cut = (
        by_key.withColumn("upto", upto)
        .groupBy("mix_source")
        .agg(
            F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("left_over"), F.col("key"))).alias("last_in"),
            F.min("key").alias("first"),
        )
        .select(F.col("mix_source").alias("cut_source"), F.coalesce("last_in", F.col("first") - 1).alias("cut"))
    )
    plan = targets.join(cut, F.col("mix_source").eqNullSafe(F.col("cut_source")), "left")
    return settled(plan.select("mix_source", "source_size", "target", "repeats", "cut"))


def mix_key(doc_id: Column, seed: str) -> Column:
    """A document's place in its source's random order: 63 bits, the same in
    every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def mix(docs: DataFrame, seed: str = "mix", **settings) -> DataFrame:
    """All documents with ``copies``, the times that the mix takes each.

    Adds ``source_size``, ``target`` and ``copies``; a column of one of these
    names in the input is replaced. Settings are those of :func:`plan_mix`.
    A null source is a source of its own. A null text has no words. Rows with
    the same id (null ids too) share a place and are taken together. An empty
    table gives an empty result.
    """
    plan = small_side(plan_mix(docs, seed=seed, **settings))
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c not in ("source_size", "target", "copies")]
    joined = docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.mix_source")), "left")
    last = F.when(mix_key(F.col("d.doc_id"), seed) <= F.col("p.cut"), 1).otherwise(0)
    return joined.select(*kept, "p.source_size", "p.target", (F.col("p.repeats") + last).alias("copies"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as many times as the mix takes it, with
    the input's columns."""
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    taken = mix(whole, **settings).where("copies > 0")
    again = taken.select("row", F.explode(F.expr("array_repeat(0, int(copies))")))
    return again.select("row.*")

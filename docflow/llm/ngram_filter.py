"""A language model held in a Bloom filter of logarithmic counts.

Pairs of words are stored by what their counts are, roughly: a pair seen at
least ``BASE ** q`` times is put into the filter with each of the numbers 0 to
``q``. Reading it back means asking for (pair, 0), (pair, 1), ... until the
answer is no. Single words are counted exactly.

The filter holds every pair and grows with the corpus. It is cut into parts by
the hash of the pair, each as large as its entries need. Texts don't meet the
whole model: they are grouped, and each group asks every part once for the
distinct words and pairs that fall to it. So neither a frequent word nor a
frequent pair makes one part larger than others.

The model takes ``DISCOUNT`` off each pair's count and gives what is left to
single words: ``P(w | v) = (c(v, w) - DISCOUNT) / c(v) + a(v) * P(w)``, with
``a(v)`` such that the probabilities after ``v`` add up to 1. ``c(v, w)`` is the
count rounded down to a power of ``BASE``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm.repeats import loosened, packed
from docflow.llm.tables import settled
from docflow.llm.text_bytes import mixed, parts, words

BASE = 1.5
HASHES = 12
DISCOUNT = 0.75
END = np.uint64(0x656E64)  # stands for the end of a text
PAIR = np.uint64(2**40 - 1)  # pairs are named by five bytes; the filter errs far more often than they do
TOKENS = 1_000_000  # counted at a time
PART_CHARS = 16_000_000  # of text for each part of the model and each group of texts

COUNTED = "part int, words binary, word_counts binary, pairs binary, firsts binary, pair_counts binary"
MODEL = "part int, held binary, words binary, word_counts binary, firsts binary, taken binary, total long, kinds long"
ASKED = "part int, home int, words binary, pairs binary"
ANSWERS = "home int, part int, word_counts binary, taken binary, pair_counts binary"


def level(counts: np.ndarray) -> np.ndarray:
    """The largest ``q`` with ``BASE ** q <= count``."""
    return np.floor(np.log(counts) / math.log(BASE) + 1e-9).astype(np.int64)


def places(keys: np.ndarray, step: int, bits: int) -> Iterator[np.ndarray]:
    """Where (key, step) is kept: bit numbers inside the key's part."""
    h = mixed(keys + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
    other = mixed(h) | np.uint64(1)
    for k in range(HASHES):
        yield ((h + np.uint64(k) * other) >> np.uint64(8)) % np.uint64(bits)


def filled(keys: np.ndarray, levels: np.ndarray) -> bytes:
    """One part of the filter, half of its bits set."""
    held = np.zeros(8 * math.ceil(((levels + 1).sum() * HASHES / math.log(2) + 1) / 8), bool)
    for step in range(int(levels.max(initial=-1)) + 1):
        for place in places(keys[levels >= step], step, len(held)):
            held[place] = True
    return np.packbits(held).tobytes()


def read_levels(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One more than the level of each pair; 0 for pairs that the part of the
    filter doesn't hold."""
    found, left, step = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
    while len(left) and len(held):
        hit = np.ones(len(left), bool)
        for place in places(keys[left], step, len(held) * 8):
            hit &= (held[(place >> np.uint64(3)).astype(np.int64)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
        left = left[hit]
        step += 1
        found[left] = step
    return found


def tokens_of(part):
    """The hashes of all tokens of a part, each text closed by its end, and the
    number of tokens per text."""
    found = words(part, lower=True)
    return np.insert(found.hashes, np.cumsum(found.counts), END), found.counts + 1


def place_in(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where the asked keys stand in a sorted table; -1 for those that don't."""
    if not len(keys):
        return np.full(len(asked), -1)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, at, -1)


def pairs_of(tokens: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens that follow another one in their text stand, and a key for
    each of them with the one before."""
    follows = np.ones(len(tokens), bool)
    follows[np.cumsum(per_text) - per_text] = False
    at = np.flatnonzero(follows)
    return at, mixed(mixed(tokens[at - 1]) + tokens[at]) & PAIR


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the sums of their values, and where each key
    stands first."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(keys)])
    sums = np.add.reduceat(values[order], first) if len(keys) else values
    return keys[order][first], sums, order[first]


def by_part(keys: np.ndarray, count: int, within=()) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by the part they fall to, in it by ``within``, and
    where each part begins."""
    part = mixed(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) % np.uint64(count)
    order = np.lexsort((*within, part))
    return order, np.searchsorted(part[order], np.arange(count + 1, dtype=np.uint64))


def pieces(count: int, columns: dict[str, tuple]) -> dict[str, list]:
    """Columns cut at the bounds of the parts and packed, for the parts that hold
    anything; each column has its values, its cuts and whether steps are kept."""
    held = np.flatnonzero(np.any([np.diff(cuts) > 0 for _, cuts, _ in columns.values()], axis=0))
    out = {name: [packed(values[cuts[p] : cuts[p + 1]], steps) for p in held] for name, (values, cuts, steps) in columns.items()}
    return {"part": held.tolist(), **out}


def unpacked(table: pa.Table, name: str, kind, steps: bool = False) -> np.ndarray:
    return loosened(table.column(name).to_pylist(), kind, steps)


def arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))])


def learn(training: DataFrame, count: int) -> DataFrame:
    """The model in ``count`` parts. A part has its piece of the filter, its
    words with their counts, and rows that say how much of a word's count its
    pairs have taken."""

    def gather(batches: Iterator) -> Iterator:
        def rows(held: list) -> pa.RecordBatch:
            tokens, keys, firsts = (np.concatenate(x) for x in zip(*held))
            names, n = np.unique(tokens, return_counts=True)
            order, cuts = by_part(names, count, [names])
            columns = {"words": (names[order], cuts, True), "word_counts": (n[order], cuts, False)}
            names, n, at = summed(keys, np.ones(len(keys), np.int64))
            order, cuts = by_part(names, count, [firsts[at]])
            columns |= {"pairs": (names[order], cuts, False), "firsts": (firsts[at][order], cuts, True), "pair_counts": (n[order], cuts, False)}
            return pa.RecordBatch.from_pydict(pieces(count, columns), arrow(COUNTED))

        held, size = [], 0
        for batch in batches:
            for part in parts(batch.column("text")):
                tokens, per_text = tokens_of(part)
                at, keys = pairs_of(tokens, per_text)
                held.append((tokens, keys, tokens[at - 1]))
                size += len(tokens)
                if size > TOKENS:
                    yield rows(held)
                    held, size = [], 0
        if held:
            yield rows(held)

    def build(table: pa.Table) -> pa.Table:
        names, n, _ = summed(unpacked(table, "words", np.uint64, True), unpacked(table, "word_counts", np.int64))
        firsts = unpacked(table, "firsts", np.uint64, True)
        keys, seen, at = summed(unpacked(table, "pairs", np.uint64), unpacked(table, "pair_counts", np.int64))
        levels = level(seen)
        owners, taken, _ = summed(firsts[at], BASE**levels - DISCOUNT)
        order, cuts = by_part(owners, count, [owners])
        out = [{"part": table.column("part")[0].as_py(), "held": filled(keys, levels), "words": packed(names, True), "word_counts": packed(n), "total": int(n.sum()), "kinds": len(n)}]
        shares = pieces(count, {"firsts": (owners[order], cuts, True), "taken": (taken[order], cuts, False)})
        out += [dict(zip(shares, row)) for row in zip(*shares.values())]
        return pa.Table.from_pylist(out, arrow(MODEL))

    return settled(training.select("text").mapInArrow(gather, COUNTED).groupBy("part").applyInArrow(build, MODEL))


def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """What one part of the model knows of the words and pairs asked for."""
    names, n, _ = summed(unpacked(model, "words", np.uint64, True), unpacked(model, "word_counts", np.int64))
    owners, taken, _ = summed(unpacked(model, "firsts", np.uint64, True), unpacked(model, "taken", np.float64))
    held, out = np.frombuffer(b"".join(x for x in model.column("held").to_pylist() if x), np.uint8), []
    for row in asked.to_pylist():
        tokens, keys = (loosened([row[c]], np.uint64, True) for c in ("words", "pairs"))
        counts = np.append(n, 0)[place_in(names, tokens)]
        used = np.append(taken, 0.0)[place_in(owners, tokens)]
        out.append({"home": row["home"], "part": row["part"], "word_counts": packed(counts), "taken": packed(used), "pair_counts": packed(read_levels(held, keys))})
    return pa.Table.from_pylist(out, arrow(ANSWERS))


def score(docs: DataFrame, training: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Log probabilities of all texts under a model of the training texts.

    ``docs`` has ``doc_id`` and ``text``, ``training`` has ``text``; other
    columns are ignored. A-Z count as a-z, and each text ends in one end token.
    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (log10, single words with one added to
    each count) and ``score`` (log10, the mixed model). A null or empty text has
    its end only. Rows of equal id and text give one row. Without training
    texts every word is unknown, and an empty table gives an empty result. The
    model and the texts are cut into parts of about ``part_chars`` characters.
    """
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts_of = lambda df: max(least, math.ceil((df.agg(F.sum(F.length("text"))).first()[0] or 0) / part_chars))
    count, homes = parts_of(training), parts_of(docs)
    model = learn(training, count)
    sums = model.agg(F.sum("total").alias("n"), F.sum("kinds").alias("v")).first()
    total, divisor = sums["n"] or 0, (sums["n"] or 0) + (sums["v"] or 0) + 1
    owner = F.xxhash64("doc_id", "text")
    rows = docs.select("doc_id", "text", owner.alias("owner"), F.pmod(owner, F.lit(homes)).cast("int").alias("home"))

    def read(table: pa.Table):
        """The group's tokens, tokens per text, and its pairs."""
        found = [tokens_of(part) for part in parts(table.column("text").combine_chunks())]
        tokens, per_text = (np.concatenate(x) for x in zip(*found))
        return tokens, per_text, *pairs_of(tokens, per_text)

    def ask(table: pa.Table) -> pa.Table:
        tokens, _, _, keys = read(table)
        columns = {}
        for name, asked in (("words", np.unique(tokens)), ("pairs", np.unique(keys))):
            order, cuts = by_part(asked, count, [asked])
            columns[name] = (asked[order], cuts, True)
        rows = pieces(count, columns)
        return pa.Table.from_pydict({**rows, "home": [table.column("home")[0].as_py()] * len(rows["part"])}, arrow(ASKED))

    def rate(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.take(np.unique(table.column("owner").to_numpy(), return_index=True)[1])
        tokens, per_text, at, keys = read(table)
        answers = answers.sort_by("part")

        def told(asked: np.ndarray, *columns) -> list[np.ndarray]:
            names, which = np.unique(asked, return_inverse=True)
            order, out = by_part(names, count, [names])[0], []
            for name, kind in columns:
                values = np.empty(len(names), kind)
                values[order] = unpacked(answers, name, kind)
                out.append(values[which])
            return out

        n, taken = told(tokens, ("word_counts", np.int64), ("taken", np.float64))
        (levels,) = told(keys, ("pair_counts", np.uint8))
        single = (n + 1) / divisor
        mixture, before = single.copy(), np.maximum(n[at - 1], 1)
        pair = np.where(levels > 0, BASE ** (levels.astype(np.float64) - 1) - DISCOUNT, 0.0)
        known = n[at - 1] > 0
        mixture[at] = np.where(known, (pair + (before - taken[at - 1]) * single[at]) / before, single[at])
        add = lambda x: np.add.reduceat(x, np.cumsum(per_text) - per_text)
        columns = [per_text.astype(np.int64), add((n > 0).astype(np.int64)), np.full(len(per_text), total), add(np.log10(single)), add(np.log10(mixture))]
        return pa.Table.from_arrays([table.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    # All columns, so that both steps can read one exchange of the texts.
    asked = rows.groupBy("home").applyInArrow(ask, ASKED)
    answers = asked.groupBy("part").cogroup(model.groupBy("part")).applyInArrow(answer, ANSWERS)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("home").cogroup(answers.groupBy("home")).applyInArrow(rate, schema)

"""Near-duplicate documents by tensored MinHash banding.

A text's set holds its distinct shingles. Texts of equal sets are one node from
the start. Each node has two small collections of MinHash values, ``SIDE`` groups
of ``GROUP`` on either side, and its table keys are all pairs of a left and a
right group: a hundred keys from sixty values. Nodes that share a key, and whose
short sketches agree well enough, form families. Inside a family every pair is
then compared on the full sets, in blocks, and only links that join something
new are kept. Families that are larger than a block are compared block by block
in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm import repeats, text_bytes
from docflow.llm.components import components
from docflow.llm.passages import as_part
from docflow.llm.tables import settled

SIDE, GROUP, SKETCH = 10, 3, 16
ALIKE = 6  # of the sketch's values; sets of similarity 0.8 miss it once in 50,000 times
_FACTORS = np.random.default_rng(11).integers(1, 2**63, 2 * SIDE * GROUP, np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK = 1000
CHUNK = 1_000_000  # bytes of text in hand at a time


def shingle_sets(part, size: int):
    """Distinct shingle hashes of every text, in order, and where each text's
    begin (one entry more than texts). Shorter texts are one shingle."""
    found = text_bytes.words(part, lower=True)
    keys = text_bytes.windows(np.append(found.hashes, np.zeros(size, np.uint64)), size, 7)[: len(found.hashes)]
    begin = np.cumsum(found.counts) - found.counts
    row = np.repeat(np.arange(len(found.counts)), found.counts)
    left = found.counts[row] - (np.arange(len(row)) - begin[row])
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    for i in short:
        own = found.hashes[begin[i] : begin[i] + found.counts[i]]
        keys[begin[i]] = text_bytes.windows(np.append(own, np.full(size - len(own), len(own), np.uint64)), size, 8)[0]
    good = (left >= size) | np.isin(np.arange(len(row)), begin[short])
    row, keys = row[good], keys[good]
    order = np.lexsort((keys, row))
    row, keys = row[order], keys[order]
    new = np.append(True, (np.diff(row) != 0) | (np.diff(keys) != 0))[: len(row)]
    return keys[new], np.searchsorted(row[new], np.arange(len(found.counts) + 1))


def per_set(values: np.ndarray, begin: np.ndarray, how) -> np.ndarray:
    """``how.reduceat`` per set; 0 for empty ones."""
    out = np.zeros(len(begin) - 1, values.dtype)
    full = np.flatnonzero(np.diff(begin))
    if len(full):
        out[full] = how.reduceat(values, begin[full])
    return out


def nodes(keys: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A number that names each set."""
    total = per_set(text_bytes.mixed(keys), begin, np.add)
    return (text_bytes.mixed(total + np.diff(begin).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def table_keys(keys: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table keys of every set, and its sketch: 16 values of four bits."""
    values = np.column_stack([per_set(keys * f, begin, np.minimum) for f in _FACTORS])
    bits = (text_bytes.mixed(values[:, :SKETCH]) & np.uint64(15)) << np.arange(0, 4 * SKETCH, 4, dtype=np.uint64)
    sketch = np.bitwise_or.reduce(bits, axis=1)
    groups = values.reshape(-1, 2 * SIDE, GROUP)
    mixed = text_bytes.mixed(groups[:, :, 0] + text_bytes.mixed(groups[:, :, 1] + text_bytes.mixed(groups[:, :, 2])))
    left, right = mixed[:, :SIDE, None], mixed[:, None, SIDE:]
    number = np.arange(SIDE * SIDE, dtype=np.uint64).reshape(SIDE, SIDE)
    return text_bytes.mixed(left + text_bytes.mixed(right + number)).reshape(len(values), -1), sketch


def compare(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Links among sets of one family whose similarity is at least ``least``
    percent. Of all links only those are returned that join two groups not yet
    joined. If the rows come from two blocks, only pairs across count."""
    rows = rows.drop_duplicates("node").sort_values("node")
    sets, node, side = [np.frombuffer(s, np.uint64) for s in rows["shingles"]], rows["node"].to_numpy(), rows["side"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    begin = np.append(0, np.cumsum(sizes))
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    held, group, links = np.zeros(shingle.max() + 1, np.int32), np.arange(len(node)), []
    two = side.min() != side.max()
    for i in range(len(node) - 1):
        others = np.flatnonzero(group != group[i]) if i else np.arange(1, len(node))
        others = others[(others > i) & ((side[others] != side[i]) | (not two))]
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= least * np.maximum(sizes[others], sizes[i])]
        if not len(others):
            continue
        own = shingle[begin[i] : begin[i + 1]]
        held[own] = 1
        at = np.repeat(begin[others] - np.append(0, np.cumsum(sizes[others]))[:-1], sizes[others]) + np.arange(sizes[others].sum())
        shared = np.add.reduceat(held[shingle[at]], np.append(0, np.cumsum(sizes[others]))[:-1])
        held[own] = 0
        for j in others[100 * shared >= least * (sizes[others] + sizes[i] - shared)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((node[i], node[j]))
    return pd.DataFrame(links, columns=["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle-set similarity of at least
    ``similarity`` percent, directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept`` (whether that is the document itself).
    A-Z count as a-z. A text of fewer words than a shingle is one shingle; one
    without words, or null, has none and is a group of its own. Rows of equal
    id are each judged by their text; a null id is the smallest. Other columns
    are ignored, and an empty table gives an empty result.
    """
    parts = repeats.part_count(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    def describe(batches: Iterator) -> Iterator:
        for batch in batches:
            for part in text_bytes.parts(batch.column("text"), CHUNK):
                keys, begin = shingle_sets(part, shingle)
                columns = [batch.column("id")[part.first : part.last], pa.array(np.diff(begin)), pa.array(nodes(keys, begin))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "node"])

    def band(batches: Iterator) -> Iterator:
        seen: set = set()
        for batch in batches:
            for part in text_bytes.parts(batch.column("text"), CHUNK):
                keys, begin = shingle_sets(part, shingle)
                own = nodes(keys, begin)
                new = np.array([len_ > 0 and n not in seen and not seen.add(n) for n, len_ in zip(own.tolist(), np.diff(begin))], bool)
                if new.any():
                    found, sketch = table_keys(keys, begin)
                    number, more = np.repeat(own[new], SIDE * SIDE), np.repeat(sketch[new], SIDE * SIDE)
                    none = np.zeros(len(number), np.int32)
                    frame = repeats.dealt(found[new].ravel() & np.uint64(2**40 - 1), more, none, number, none, parts)
                    frame["places"] = b""
                    yield pa.RecordBatch.from_pandas(frame, preserve_index=False).cast(dealt)

    dealt = pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in ("keys", "more", "ids", "owners", "places")]])

    def candidates(frame: pd.DataFrame) -> pd.DataFrame:
        keys, more, own = repeats.unpacked(frame, keys=np.uint64, more=np.uint64, owners=np.int64)
        order = np.lexsort((own, keys))
        keys, more, own = (x[order] for x in (keys, more, own))
        halves, out = more.view(np.uint8).reshape(-1, SKETCH // 2), []
        sketch = np.column_stack([halves & 15, halves >> 4])
        group = np.cumsum(np.append(True, np.diff(keys) != 0)) - 1
        # Nodes with a key are compared with its smallest one, the same for most
        # keys of a large group. Any that are unlike it are then compared with all
        # others of the key in turn, until each has been matched or has led.
        here, alone = np.arange(len(own)), np.ones(len(own), bool)
        while len(here):
            waits = here[alone[here]]
            lead = np.full(group[-1] + 1, -1)
            lead[group[waits[::-1]]] = waits[::-1]
            here = here[lead[group[here]] >= 0]
            first = lead[group[here]]
            alike = (sketch[here] == sketch[first]).sum(axis=1) >= ALIKE
            pair, first = here[alike], first[alike]
            alone[pair] = False
            apart = own[pair] != own[first]
            out.append(pd.DataFrame({"a": own[pair][apart], "b": own[first][apart]}).drop_duplicates())
            here = here[np.bincount(group[here[alone[here]]], minlength=group[-1] + 1)[group[here]] > 0]
        return pd.concat(out).drop_duplicates()

    described = settled(texts.mapInArrow(describe, "id long, n long, node long"))
    pairs = texts.mapInArrow(band, repeats.DEALT).groupBy("part").applyInPandas(candidates, "a long, b long")
    families = components(pairs)
    # Members of a large family fall into blocks; each pair of blocks is a task.
    counts = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = families.join(counts, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = settled(members.withColumn("home", F.pmod("node", F.lit(parts)).cast("int")))

    def squeeze(batches: Iterator) -> Iterator:
        seen: set = set()
        for batch in batches:
            found = [nodes(*shingle_sets(part, shingle)) for part in text_bytes.parts(batch.column("text"), CHUNK)]
            own = np.concatenate(found or [np.zeros(0, np.int64)])
            new = np.array([n not in seen and not seen.add(n) for n in own.tolist()], bool)
            own = own[new]
            raw = [(t or "").encode() for t in batch.column("text").filter(pa.array(new)).to_pylist()]
            packed = [pa.compress(t, "zstd", asbytes=True) for t in raw]
            columns = [pa.array((own % parts).astype(np.int32)), pa.array(own), pa.array([len(t) for t in raw], pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["home", "node", "size", "text"])

    def take_sets(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        both = rows.drop_duplicates("node").merge(own, on="node")
        out = []
        for at in range(0, len(both), 500):
            some = both.iloc[at : at + 500]
            raw = [pa.decompress(t, n, "zstd", asbytes=True) if n else b"" for t, n in zip(some["text"], some["size"])]
            keys, begin = shingle_sets(as_part(raw), shingle)
            sets = [keys[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])]
            out.append(some[["root", "blocks", "block", "node"]].assign(shingles=sets))
        return pd.concat(out) if out else pd.DataFrame(columns=["root", "blocks", "block", "node", "shingles"])

    compressed = texts.mapInArrow(squeeze, "home int, node long, size long, text binary")
    chosen = members.select("home", "node", "root", "blocks", "block")
    sets = compressed.groupBy("home").cogroup(chosen.groupBy("home")).applyInPandas(take_sets, "root long, blocks int, block int, node long, shingles binary")
    other = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = other.select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), F.col("block").alias("side"), "node", "shingles")
    links = tasks.groupBy("root", "i", "j").applyInPandas(lambda frame: compare(frame, similarity), "a long, b long")
    groups = components(links)
    named = described.join(groups, "node", "left").withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    lowest = F.coalesce("id", F.lit(-(2**63)))
    least = named.where("n > 0").groupBy("root").agg(F.min(lowest).alias("least"))
    out = named.join(least, "root", "left").withColumn("least", F.coalesce("least", lowest))
    component = F.when(F.col("least") > -(2**63), F.col("least"))
    return out.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("least") == lowest).alias("kept")
    )

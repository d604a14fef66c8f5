"""Repeated passages, found by where they start first.

Three steps serve every kind of passage. *Anchors* are short windows chosen
such that any two equal passages hold an equal anchor at the same place; an
anchor that occurs once can't lie in a repeated passage. Only passages around
anchors that recur are then compared, and those that also start earlier are
marked. Last, the marks meet the texts.

Anchors and passages travel as packed arrays, dealt by hash to parts whose number
follows the size of the texts, so one row stands for thousands of them.
Texts and marks meet in groups by the hash of the row, and travel compressed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm import text_bytes
from docflow.llm.text_bytes import Part

PLACES = "home int, owners binary, places binary"
DEALT = "part int, keys binary, more binary, ids binary, owners binary, places binary"


PART_CHARS = 8_000_000


def part_count(docs: DataFrame) -> int:
    """Parts of about ``PART_CHARS`` characters of text each, one for every
    shuffle partition at least."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(chars / PART_CHARS))


def with_owner(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``owner``, a hash that names the row. Rows of
    equal id and text have one owner and so one fate; a null id comes first."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"), "text", F.xxhash64("doc_id", "text").alias("owner")
    )


STEPS = {"ids", "owners", "places"}  # columns that are kept as differences


def packed(values: np.ndarray, steps: bool = False) -> bytes:
    """Numbers, or the steps between them, as compressed bytes: all first bytes,
    all second ones and so on. The length of what is compressed stands in front."""
    if steps:
        values = np.diff(values, prepend=values.dtype.type(0))
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()
    return len(raw).to_bytes(4, "little") + pa.compress(raw, "zstd", asbytes=True)


def loosened(texts, kind, steps: bool = False) -> np.ndarray:
    """The numbers of several packed arrays, one after the other."""
    found = [np.zeros(0, kind)]
    for text in texts:
        if text and (size := int.from_bytes(text[:4], "little")):
            raw = np.frombuffer(pa.decompress(text[4:], size, "zstd", asbytes=True), np.uint8)
            numbers = np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
            found.append(np.cumsum(numbers, dtype=kind) if steps else numbers)
    return np.concatenate(found)


def unpacked(frame: pd.DataFrame, **kinds) -> list[np.ndarray]:
    """The numbers of each column of packed arrays."""
    return [loosened(frame[name], kind, name in STEPS) for name, kind in kinds.items()]


def _dealt(part: np.ndarray, parts: int, name: str, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=part.dtype))
    columns = {c: x[order] for c, x in columns.items()}
    rows = [(p, *[packed(x[a:b].ravel(), c in STEPS) for c, x in columns.items()]) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
    return pd.DataFrame(rows, columns=[name, *columns])


def dealt(keys, more, ids, owners, places, parts: int, **others) -> pd.DataFrame:
    """Entries packed by the part that their key falls to."""
    part = text_bytes.mixed(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) % np.uint64(parts)
    columns = {"keys": keys, "more": more, "ids": ids, "owners": owners, "places": places.astype(np.int32)}
    return _dealt(part, parts, "part", columns | others)


def homed(owners, places, parts: int) -> pd.DataFrame:
    """Places packed by the group in which their text will be."""
    return _dealt(owners.view(np.uint64) % np.uint64(parts), parts, "home", {"owners": owners, "places": places.astype(np.int32)})


def recurring(rows: DataFrame, anchors: Callable[[Part], tuple], parts: int, across: bool) -> DataFrame:
    """Places of anchors that occur more than once; with ``across``, in more
    than one document. ``anchors`` gives row numbers, places and keys."""

    def find(batches: Iterator) -> Iterator:
        for batch in batches:
            ids, owners = (batch.column(c).to_numpy() for c in ("id", "owner"))
            found = [(p.first, *anchors(p)) for p in text_bytes.parts(batch.column("text"))]
            row = np.concatenate([first + r for first, r, _, _ in found] or [np.zeros(0, np.int64)])
            if len(row):
                place, keys = (np.concatenate([f[k] for f in found]) for k in (2, 3))
                # Five bytes tell anchors apart well enough: passages are compared later.
                frame = dealt(keys & np.uint64(2**40 - 1), np.zeros(len(keys), np.uint8), ids[row], owners[row], place, parts)
                yield pa.RecordBatch.from_pandas(frame, preserve_index=False).cast(wanted)

    wanted = pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in ("keys", "more", "ids", "owners", "places")]])

    def judge(frame: pd.DataFrame) -> pd.DataFrame:
        keys, ids, owners, places = unpacked(frame, keys=np.uint64, ids=np.int64, owners=np.int64, places=np.int32)
        order = np.argsort(keys, kind="stable")
        group = np.cumsum(np.append(0, np.diff(keys[order]) != 0))
        if across:
            first = np.flatnonzero(np.append(True, np.diff(group) > 0))
            low, high = np.minimum.reduceat(ids[order], first), np.maximum.reduceat(ids[order], first)
            again = (low < high)[group]
        else:
            again = np.bincount(group)[group] > 1
        return homed(owners[order][again], places[order][again], parts)

    return rows.mapInArrow(find, DEALT).groupBy("part").applyInPandas(judge, PLACES)


def squeezed(rows: DataFrame, parts: int) -> DataFrame:
    """The texts compressed, with the group that their places come to."""

    def squeeze(batches: Iterator) -> Iterator:
        for batch in batches:
            owners = batch.column("owner").to_numpy()
            home = pa.array((owners.view(np.uint64) % np.uint64(parts)).astype(np.int32))
            texts = [pa.compress((t or "").encode(), "zstd", asbytes=True) for t in batch.column("text").to_pylist()]
            sizes = [len((t or "").encode()) for t in batch.column("text").to_pylist()]
            columns = [home, batch.column("id"), batch.column("owner"), pa.array(sizes, pa.int64()), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["home", "id", "owner", "size", "text"])

    return rows.mapInArrow(squeeze, "home int, id long, owner long, size long, text binary")


def meet(texts: DataFrame, places: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Texts and places of one group together. ``use(texts, starts, places)``
    gets the group's texts as rows (``text`` as bytes), and the places of row
    ``i``, in order, from ``starts[i]`` to ``starts[i + 1]``."""

    def join(rows: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        owners, own = unpacked(marks, owners=np.int64, places=np.int32)
        order = np.lexsort((own, owners))
        owners, own = owners[order], own[order]
        rows = rows.sort_values("owner", ignore_index=True)
        texts = [pa.decompress(t, n, "zstd", asbytes=True) if n else b"" for t, n in zip(rows["text"], rows["size"])]
        of_row = rows["owner"].to_numpy()
        low, high = np.searchsorted(owners, of_row), np.searchsorted(owners, of_row, "right")
        return use(rows.assign(text=texts), [own[a:b] for a, b in zip(low, high)])

    return texts.groupBy("home").cogroup(places.groupBy("home")).applyInPandas(join, schema)


def runs(starts: np.ndarray, size: int) -> np.ndarray:
    """Start and end of the stretches covered by windows of one size."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    starts = starts.astype(np.int64)
    new = np.append(True, np.diff(starts) > size)
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
    return np.column_stack([starts[new], starts[last] + size])

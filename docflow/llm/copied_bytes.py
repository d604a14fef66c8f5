"""Removal of long byte strings that other documents hold already.

Each stretch of 50 bytes has anchors, the 20-byte strings in it whose hash is
least. Stretches around anchors that occur in several documents are brought
together by anchor, as hashes at first. Equal surroundings are settled so, the
first document keeps them. Only where an anchor has several kinds of them is one
of each kind sent in full; these become one text, and its suffix array with the
common prefixes of neighbours shows which strings they share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from docflow.llm import repeats, text_bytes
from docflow.llm.passages import as_part
from docflow.llm.suffix_array import common_prefixes, suffix_array

ANCHOR = 20
SLICE = 50_000
_RANK = np.uint64(0xD6E8FEB86659FD93)


def spread(values: np.ndarray, size: int, best) -> np.ndarray:
    """The best (``np.minimum`` or ``np.maximum``) of ``size`` values from each
    place on; one entry per whole run."""
    width = 1
    while width * 2 <= size:
        values, width = best(values[:-width], values[width:]), width * 2
    rest = size - width
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(size: int):
    """Finds the anchors of a part for strings of ``size`` bytes."""
    choice = size - ANCHOR + 1

    def find(part):
        none = np.zeros(0, np.int64)
        n = len(part.data)
        if n < size:
            return none, none, none.astype(np.uint64)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(text_bytes._VALUES[part.data] * text_bytes.powers(text_bytes._STEP, n), out=sums[1:])
        keys = (sums[ANCHOR:] - sums[:-ANCHOR]) * text_bytes.powers(text_bytes._BACK, n + 1)[: n - ANCHOR + 1]
        rank = (keys ^ (keys >> np.uint64(32))) * _RANK | np.uint64(1)
        least = spread(rank, choice, np.minimum)
        # Strings that would run over the end of their text choose nothing.
        ends = part.offsets[1:-1]
        for k in range(1, size):
            at = ends - k
            least[at[(at >= 0) & (at < len(least))]] = 0
        held = np.concatenate([np.zeros(choice - 1, np.uint64), least, np.zeros(choice - 1, np.uint64)])
        at = np.flatnonzero(spread(held, choice, np.maximum) == rank)
        row = np.searchsorted(part.offsets, at, "right") - 1
        return row, at - part.offsets[row], text_bytes.mixed(keys[at])

    return find


def shared_starts(texts: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Among rows of letters (0 where a row has none), the strings of ``size``
    letters that a row of smaller id holds too: their rows and places."""
    text = np.append(np.column_stack([texts, np.zeros(len(texts), np.uint8)]).ravel().astype(np.uint16) + 1, 0).astype(np.uint16)
    order = suffix_array(text, size)
    group = np.cumsum(common_prefixes(text, order, size)[order] < size) - 1
    row = np.minimum(order // (texts.shape[1] + 1), len(ids) - 1)
    least = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids[row])
    blank = np.append(0, np.cumsum(text < 2))
    whole = blank[np.minimum(order + size, len(text))] == blank[order]
    later = order[(ids[row] > least[group]) & whole]
    return later // (texts.shape[1] + 1), later % (texts.shape[1] + 1)


def repeated_cores(around: np.ndarray, size: int) -> np.ndarray:
    """Which surroundings may share a string of ``size`` letters that holds
    their anchor. Such a string starts in one of three ranges, and all strings
    of a range have a core in common; one of the cores has to recur."""
    reach = around.shape[1] - size
    lows = [0, reach // 3, 2 * (reach // 3), reach]
    factors = np.random.default_rng(6).integers(1, 2**63, around.shape[1], np.uint64) * np.uint64(2) + np.uint64(1)
    found = np.zeros(len(around), bool)
    for low, high in zip(lows[:-1], lows[1:]):
        core = np.zeros(len(around), np.uint64)
        for k in range(high, low + size):
            core += around[:, k] * factors[k]
        _, which, count = np.unique(core, return_inverse=True, return_counts=True)
        found |= count[which] > 1
    return found


def outer(starts: np.ndarray) -> np.ndarray:
    """The first and last start of each run in a row. Rows are shorter than a
    string, so the strings at both ends cover what all of the run cover."""
    wide = np.pad(starts, ((0, 0), (1, 1)))
    return starts & ~(wide[:, :-2] & wide[:, 2:])


def without_copies(docs: DataFrame, size: int = 50) -> DataFrame:
    """What is left of each text without byte strings of earlier documents.

    A byte goes when a string of ``size`` bytes around it also starts in a row
    of smaller ``doc_id``. Strings are judged on the given texts and lie within
    one text. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept`` (the remaining bytes) and its SHA-256 as ``kept_sha256``. A null or
    empty text has no bytes. A null id comes before all others; rows of one id
    take nothing from each other. Other columns are ignored, and an empty table
    gives an empty result.
    """
    parts = repeats.part_count(docs)
    rows = repeats.with_owner(docs)
    texts = repeats.squeezed(rows, parts)
    reach = size - ANCHOR  # strings with an anchor start up to this much before it
    columns = ["part", "keys", "more", "ids", "owners", "places"]

    def surroundings(rows: pd.DataFrame, places: list, shown: bool) -> pd.DataFrame:
        """The anchors at some places with a hash of what is around them, and
        with the bytes themselves if they are to be ``shown``."""
        out = []
        held = [i for i, p in enumerate(places) if len(p)]
        for at in range(0, len(held), 500):
            some = held[at : at + 500]
            edge = b"\xff" * size  # no byte of UTF-8; becomes letter 0
            data = np.frombuffer(edge + b"".join(rows["text"][i] + edge for i in some), np.uint8) + np.uint8(1)
            begin = size + np.append(0, np.cumsum([len(rows["text"][i]) + size for i in some]))[:-1]
            count = [len(places[i]) for i in some]
            place = np.concatenate([places[i] for i in some]).astype(np.int64)
            where = np.repeat(begin, count) + place
            around = np.lib.stride_tricks.sliding_window_view(data, reach + size)[where - reach]
            keys, more = (np.zeros(len(where), np.uint64) for _ in range(2))
            factors = np.random.default_rng(5).integers(1, 2**63, reach + size, np.uint64) * np.uint64(2) + np.uint64(1)
            for k in range(reach + size):
                value = around[:, k].astype(np.uint64) * factors[k]
                more += value
                if reach <= k < size:
                    keys += value
            keys, more = text_bytes.mixed(keys), text_bytes.mixed(more)
            ids, owners = (np.repeat(rows[c].to_numpy()[some], count) for c in ("id", "owner"))
            out.append(repeats.dealt(keys, more, ids, owners, place, parts, **({"around": around} if shown else {})))
        return pd.concat(out) if out else pd.DataFrame(columns=[*columns, *["around"] * shown])

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        """Equal surroundings: every string of a later document goes. Where an
        anchor has several kinds, the first of each kind stays open."""
        kinds = {"keys": np.uint64, "more": np.uint64, "ids": np.int64, "owners": np.int64, "places": np.int32}
        keys, more, ids, owners, places = repeats.unpacked(frame, **kinds)
        order = np.lexsort((ids, more, keys))
        new_key = np.append(True, np.diff(keys[order]) != 0)
        new = new_key | np.append(True, np.diff(more[order]) != 0)
        first, key = np.flatnonzero(new)[np.cumsum(new) - 1], np.cumsum(new_key) - 1
        later = ids[order] > ids[order][first]
        left = order[~later & (np.bincount(key[new])[key] > 1)]
        # Both ends of the stretch in which strings with the anchor start.
        gone = np.repeat(order[later], 2)
        ends = places[gone] - np.tile([reach, 0], len(gone) // 2)
        out = [repeats.homed(owners[gone], ends, parts).assign(open=False), repeats.homed(owners[left], places[left], parts).assign(open=True)]
        return pd.concat(out)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        """Different surroundings of an anchor: the suffix array tells which
        strings also start in a row of smaller id."""
        kinds = {"keys": np.uint64, "more": np.uint64, "ids": np.int64, "owners": np.int64, "places": np.int32, "around": np.uint8}
        keys, more, ids, owners, places, around = repeats.unpacked(frame, **kinds)
        around = around.reshape(-1, reach + size)
        order = np.lexsort((more, keys))
        ends = np.append(np.flatnonzero(np.diff(keys[order])) + 1, len(keys))
        found, at = [], 0
        while at < len(keys):
            # Whole keys, some thousands of entries at a time.
            end = int(ends[min(np.searchsorted(ends, at + SLICE), len(ends) - 1)])
            some, at = order[at:end], end
            new = np.append(True, (np.diff(keys[some]) != 0) | (np.diff(more[some]) != 0))
            kind = some[new]
            kind_of = np.flatnonzero(repeated_cores(around[kind], size))
            shared = np.zeros((len(kind), reach + 1), bool)
            if len(kind_of):
                row, start = shared_starts(around[kind[kind_of]], ids[kind[kind_of]], size)
                shared[kind_of[row], start] = True
            entry, start = np.nonzero(outer(shared)[np.cumsum(new) - 1])
            found.append((some[entry], start))
        entry, start = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        return repeats.homed(owners[entry], places[entry] - reach + start, parts)

    def cut(rows: pd.DataFrame, places: list) -> pd.DataFrame:
        out = []
        for doc_id, text, starts in zip(rows["id"], rows["text"], places):
            gone = repeats.runs(np.unique(np.clip(starts, 0, max(0, len(text) - size))), size)
            ends = [0, *gone.ravel().tolist(), len(text)]
            rest = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
            removed = len(text) - len(rest)
            out.append((None if doc_id == -(2**63) else doc_id, len(text), removed, len(gone), rest, hashlib.sha256(rest).hexdigest()))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        return pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    again = repeats.recurring(rows, anchors(size), parts, across=True)
    near = repeats.meet(texts, again, lambda rows, places: surroundings(rows, places, False), repeats.DEALT)
    settled = near.groupBy("part").applyInPandas(settle, repeats.PLACES + ", open boolean")
    left = settled.where("open").drop("open")
    shown = repeats.meet(texts, left, lambda rows, places: surroundings(rows, places, True), repeats.DEALT + ", around binary")
    gone = settled.where("not open").drop("open").unionByName(shown.groupBy("part").applyInPandas(compare, repeats.PLACES))
    return repeats.meet(texts, gone, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")

"""Removal of word passages that also start earlier in the corpus.

Anchors stand where the word number modulo 13 is in a difference cover: for any
two places in texts there is a step below 13 after which both are at anchors. So
two equal passages of 20 words share an anchor of 8 words at the same place in
both. Anchors that recur are then extended to all passages that hold them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from docflow.llm import repeats, text_bytes

PERIOD, COVER = 13, np.array([0, 1, 3, 9])


def anchors(size: int):
    """Finds the anchors of a part for passages of ``size`` words."""
    width = size - PERIOD + 1

    def find(part):
        found = text_bytes.words(part)
        keys = text_bytes.windows(found.hashes, width, 1)
        begin = np.cumsum(found.counts) - found.counts
        row = np.repeat(np.arange(len(found.counts)), found.counts)
        place = np.arange(len(row)) - begin[row]
        fits = np.isin(place % PERIOD, COVER) & (place + width <= found.counts[row])
        at = np.flatnonzero(fits)
        return row[at], place[at], keys[at]

    return find


def as_part(texts: list[bytes]) -> text_bytes.Part:
    offsets = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
    return text_bytes.Part(0, len(texts), np.frombuffer(b"".join(texts), np.uint8), offsets)


def without_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """What is left of each text without the words of repeated passages.

    A word goes when a passage of ``size`` words around it also starts earlier:
    in a row of smaller ``doc_id``, or before it in the same text. Passages are
    judged on the given texts. Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``kept`` (the rest, joined by one space) and its SHA-256 as
    ``kept_sha256``. A null or empty text has no words. A null id comes before
    all others; rows of equal id and text count as one and get the same result.
    Other columns are ignored, and an empty table gives an empty result.
    """
    parts = repeats.part_count(docs)
    rows = repeats.with_owner(docs)
    texts = repeats.squeezed(rows, parts)
    around = PERIOD - 1  # an anchor's passages start up to this many words before it

    def extend(rows: pd.DataFrame, places: list) -> pd.DataFrame:
        out = []
        held = [i for i, p in enumerate(places) if len(p)]
        for at in range(0, len(held), 500):
            some = held[at : at + 500]
            found = text_bytes.words(as_part([rows["text"][i] for i in some]))
            keys, more = (text_bytes.windows(found.hashes, size, seed) for seed in (2, 3))
            begin = np.append(0, np.cumsum(found.counts))
            near = np.zeros(begin[-1] + size + 1, np.int32)
            for k, i in enumerate(some):
                np.add.at(near, begin[k] + np.maximum(places[i] - around, 0), 1)
                np.add.at(near, begin[k] + places[i] + 1, -1)
            row = np.repeat(np.arange(len(some)), found.counts)
            place = np.arange(len(row)) - begin[row]
            good = np.flatnonzero((np.cumsum(near)[: len(row)] > 0) & (place + size <= found.counts[row]))
            ids, owners = (rows[c].to_numpy()[some][row[good]] for c in ("id", "owner"))
            out.append(repeats.dealt(keys[good], more[good], ids, owners, place[good], parts))
        return pd.concat(out) if out else pd.DataFrame(columns=["part", "keys", "more", "ids", "owners", "places"])

    def judge(frame: pd.DataFrame) -> pd.DataFrame:
        kinds = {"keys": np.uint64, "more": np.uint64, "ids": np.int64, "owners": np.int64, "places": np.int32}
        keys, more, ids, owners, places = repeats.unpacked(frame, **kinds)
        order = np.lexsort((places, ids, more, keys))
        keys, more, ids, owners, places = (x[order] for x in (keys, more, ids, owners, places))
        same = np.append(False, (np.diff(keys) == 0) & (np.diff(more) == 0))
        # The first of a group stays, and so do its copies in rows of the same id.
        group = np.cumsum(~same) - 1
        first = np.flatnonzero(~same)[group]
        later = (ids > ids[first]) | (places > places[first])
        return repeats.homed(owners[later], places[later], parts)

    def cut(rows: pd.DataFrame, places: list) -> pd.DataFrame:
        out = []
        for doc_id, text, starts in zip(rows["id"], rows["text"], places):
            words = text.split()
            gone, kept, at = 0, [], 0
            for a, b in repeats.runs(starts, size):
                kept += words[at:a]
                gone, at = gone + b - a, b
            rest = b" ".join(kept + words[at:])
            out.append((None if doc_id == -(2**63) else doc_id, len(words), gone, rest.decode(), hashlib.sha256(rest).hexdigest()))
        return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept", "kept_sha256"]).astype({"doc_id": "Int64"})

    again = repeats.recurring(rows, anchors(size), parts, across=False)
    passages = repeats.meet(texts, again, extend, repeats.DEALT)
    later = passages.groupBy("part").applyInPandas(judge, repeats.PLACES)
    return repeats.meet(texts, later, cut, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")

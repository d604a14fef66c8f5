"""Documents drawn by how much their wording resembles a target's.

Features are runs of one to three words, hashed into buckets. A bucket's gain
compares how often target and corpus use it; a document weighs the gains of its
features, and chance is added to the weights so that the drawn documents follow
the target without all being its closest neighbours.

Words never cross a line break, so texts are cut into lines there. The features
of a line are counted once, however many documents hold it, and multiplied by its
occurrences. Runs of words that span a line break are counted separately, per
document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm import text_bytes
from docflow.llm.places import numbered

BUCKETS, LONGEST, SHORT = 10_000, 3, 64

# A-Z as a-z; words hold digits, letters and all that isn't ASCII.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _after_zeros() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 by the byte, and what each byte of a checksum becomes after 0 to
    ``SHORT`` zero bytes. Checksums are linear, so these join them."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    now = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    out = [now]
    for _ in range(SHORT):
        out.append(now := step[now & 255] ^ now >> 8)
    return step, np.array(out)


_STEP, _ZEROS = _after_zeros()


def joined(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksums of texts put together; ``size``: bytes of the second ones."""
    out, left, at = first.copy(), size.copy(), np.arange(len(first))
    while len(at):
        now, some = out[at], np.minimum(left[at], SHORT)
        out[at] = _ZEROS[some, 0, now & 255] ^ _ZEROS[some, 1, now >> 8 & 255] ^ _ZEROS[some, 2, now >> 16 & 255] ^ _ZEROS[some, 3, now >> 24]
        left[at] -= some
        at = at[left[at] > 0]
    return out ^ second


def checksums(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of many short stretches of bytes, by the place in the stretch."""
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    out = np.full(len(start), 0xFFFFFFFF, np.uint32)
    long = int(np.searchsorted(-size, -SHORT))
    for k in range(int(size[long]) if long < len(size) else 0):
        some = slice(long, np.searchsorted(-size, -k))
        out[some] = _STEP[(out[some] ^ data[start[some] + k]) & 255] ^ out[some] >> 8
    out[long:] ^= np.uint32(0xFFFFFFFF)
    out[:long] = [zlib.crc32(data[a : a + n]) for a, n in zip(start[:long], size[:long])]
    back = np.empty_like(out)
    back[order] = out
    return back


def features(part: text_bytes.Part, across: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row and bucket of every feature, and each row's number of words;
    with ``across``, only features whose words aren't all on one line."""
    data = _LOWER[part.data]
    inside, edge = _IN_WORD[data], np.zeros(len(data) + 1, bool)
    edge[part.offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside)[:-1]))
    end = np.flatnonzero(inside & (edge[1:] | ~np.append(inside, False)[1:])) + 1
    count = np.diff(np.searchsorted(start, part.offsets))
    row, at = np.repeat(np.arange(len(count)), count), np.arange(len(start))
    line = np.cumsum(data == 10)[start] if across else np.zeros(len(start), np.int64)
    if across:
        # Only words that have a line break within reach.
        near = np.zeros(len(start), bool)
        for k in range(1, LONGEST):
            apart = (line[k:] != line[:-k]) & (row[k:] == row[:-k])
            near[k:] |= apart
            near[: len(near) - k] |= apart
            for j in range(1, k):
                near[j : len(near) - k + j] |= apart
        start, end, row, at, line = (x[near] for x in (start, end, row, at, line))
    own = checksums(data, start, end - start)
    run, rows, found = own, [] if across else [row], [] if across else [own]
    space = np.full(1, zlib.crc32(b" "), np.uint32)
    for n in range(1, LONGEST):
        run = joined(joined(run[:-1], space, np.ones(max(0, len(run) - 1), np.int64)), own[n:], (end - start)[n:])
        whole = (row[n:] == row[: len(run)]) & (at[n:] - at[: len(run)] == n)
        whole &= (line[n:] != line[: len(run)]) | (not across)
        rows.append(row[: len(run)][whole])
        found.append(run[whole])
    return np.concatenate(rows), (np.concatenate(found) % BUCKETS).astype(np.int64), count


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator, across: bool) -> Iterator:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            times = None if across else batch.column("times").to_numpy()
            for part in text_bytes.parts(batch.column("text")):
                row, bucket, _ = features(part, across)
                if times is None:
                    total += np.bincount(bucket, minlength=BUCKETS)
                else:
                    np.add.at(total, bucket, times[part.first + row])
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    texts = docs.select("text").where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
    within = lines.mapInArrow(lambda batches: count(batches, False), "bucket long, n long")
    spanning = texts.mapInArrow(lambda batches: count(batches, True), "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for r in within.unionByName(spanning).groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often, with one added to
    each count, the target uses a bucket than the corpus."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [((t + 1) * all_corpus) / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def drawn(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``percent`` of the documents of at least ``least_words`` words, drawn
    without replacement by their likeness to the texts of ``target``.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and,
    for those drawn, ``rank`` from 1. Chance depends on ``seed`` and ``doc_id``
    only, so reruns agree. A null or empty text has no features and weighs 0. Rows
    of equal id share their chance and are judged each by its text; a null id
    comes first among equals. Without target texts all is compared with an even
    use of the buckets. Other columns are ignored; an empty table gives an
    empty result.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator) -> Iterator:
        for batch in batches:
            for part in text_bytes.parts(batch.column("text")):
                row, bucket, words = features(part)
                weight = np.zeros(len(words), np.int64)
                np.add.at(weight, row, gain[bucket])
                columns = [words, np.bincount(row, minlength=len(words)), weight]
                own = batch.column("doc_id")[part.first : part.last]
                yield pa.RecordBatch.from_arrays([own, *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    long_enough = (F.col("n_words") >= least_words).alias("long_enough")
    placed = numbered(weighed.select("*", score.alias("score"), long_enough), "long_enough", [F.desc("score"), F.asc("doc_id")])
    taken = F.col("long_enough") & (F.col("place") <= F.floor(F.col("of") * percent / 100))
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", F.when(taken, F.col("place")).alias("rank"))

"""Exact top-k search by inner product, column by column.

Vectors are held upright: a block is a matrix with one row per dimension. For a
block of queries, the scores of all candidates in a block grow by a few
dimensions at a time. What the rest of a vector can still add is at most the
product of both rests' lengths; candidates that can't reach the k-th best score
seen so far leave the block, which gets narrower from step to step.

Spark pairs every block of queries with every block of candidates by an equality
join on the number of the query block, so neither side is held whole anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP = 16


def upright(vectors: list, size: int):
    """Vectors as columns of a matrix; shorter ones end in zeros."""
    import numpy as np

    out = np.zeros((size, len(vectors)))
    for i, v in enumerate(vectors):
        out[: len(v), i] = v
    return out


def best_of_block(queries, query_ids, rows, row_ids, k: int):
    """The k best candidates of each query inside one block: query ids, row ids
    and scores. Ties go to the smaller id; a query is no candidate of its own.

    ``queries`` and ``rows`` hold whole numbers, one vector per column. Sums of
    products below 2**53 are exact in floating point; larger ones use integers."""
    import numpy as np

    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[:, order], row_ids[order]
    size = len(rows)
    q_rest = np.sqrt(np.cumsum((queries**2)[::-1], axis=0)[::-1])
    r_rest = np.sqrt(np.cumsum((rows**2)[::-1], axis=0)[::-1])
    if size and rows.size and queries.size and q_rest[0].max() * r_rest[0].max() >= 2**52:
        queries, rows, step = queries.astype(np.int64), rows.astype(np.int64), size
    else:
        step = STEP
    found = []
    for i in range(queries.shape[1]):
        own = row_ids == query_ids[i]
        left = np.flatnonzero(~own)
        scores = np.zeros(len(left), rows.dtype)
        for at in range(0, size, step):
            scores = scores + queries[at : at + step, i] @ rows[at : at + step, left]
            end = at + step
            if end < size and len(left) > k:
                bound = q_rest[end, i] * r_rest[end, left] + 0.5
                floor = np.partition(scores - bound, len(left) - k)[len(left) - k]
                stay = scores + bound >= floor
                left, scores = left[stay], scores[stay]
        top = np.lexsort((row_ids[left], -scores))[:k]
        found += [(query_ids[i], row_ids[left[t]], int(scores[t])) for t in top]
    return found


def nearest(
    queries: DataFrame, rows: DataFrame, k: int = 5, scale: int = 256, block: int = 4096, query_block: int = 512
) -> DataFrame:
    """The ``k`` rows of highest score for every query.

    Both tables have ``vec_id`` and ``embedding``. Components count as
    ``floor(scale * x)``; the score is their inner product. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and a query isn't compared with rows of its own id.
    Rows without an id, and vectors that are null or hold a null or a number
    that isn't finite, take no part; a shorter vector counts as ending in
    zeros. Repeated rows count once. Other columns are ignored. Without queries
    or without rows the result is empty.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    def usable(table: DataFrame) -> DataFrame:
        whole = table.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
        whole = whole.where(F.col("vec_id").isNotNull() & F.forall("v", finite)).dropDuplicates(["vec_id", "v"])
        return whole.select("vec_id", F.transform("v", lambda v: F.floor(v * scale).cast("double")).alias("v"))

    def packed(frame, **more):
        import pandas as pd

        size = max(map(len, frame["v"]), default=0)
        return pd.DataFrame({**more, "ids": [frame["vec_id"].to_numpy("int64").tobytes()], "m": [upright(list(frame["v"]), size).tobytes()]})

    def pack(frames: Iterator) -> Iterator:
        for frame in frames:
            for at in range(0, len(frame), block):
                yield packed(frame.iloc[at : at + block])

    asked = usable(queries)
    parts = max(1, -(-asked.count() // query_block))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).groupBy("part")
    asked = asked.applyInPandas(lambda key, frame: packed(frame, part=key[0]), "part int, ids binary, m binary")
    asked = asked.toDF("part", "q_ids", "q_m")
    held = usable(rows).mapInPandas(pack, "ids binary, m binary").toDF("r_ids", "r_m")
    held = held.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(frames: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        for frame in frames:
            out = []
            for q_ids, q_m, r_ids, r_m in zip(frame["q_ids"], frame["q_m"], frame["r_ids"], frame["r_m"]):
                q_ids, r_ids = np.frombuffer(q_ids, np.int64), np.frombuffer(r_ids, np.int64)
                q, r = (np.frombuffer(m, float).reshape(-1, len(i)) for m, i in ((q_m, q_ids), (r_m, r_ids)))
                size = min(len(q), len(r))
                out += best_of_block(q[:size], q_ids, r[:size], r_ids, k)
            yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = held.join(asked, "part").select("q_ids", "q_m", "r_ids", "r_m").mapInPandas(search, "query_id long, vec_id long, score long")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

"""Vectors linked by their cosine, found exactly with cover trees.

Vectors of one label are dealt to cells around centres, and cells to blocks of
bounded size. Cells too far apart for any link are left out; every other pair of
blocks is a task that walks both blocks' cover trees. Equal vectors count as one
with a weight, and groups of near copies are settled as whole nodes, so a group
of any size costs no list of its pairs.

Vectors without any structure, all at right angles to each other, can't be told
apart by distance bounds. Then every two blocks of a label meet, and the work
grows with the square of the label.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm.components import components
from docflow.llm.cover_tree import SLACK, Tree, angles, plant, walk
from docflow.llm.tables import settled, small_side

BLOCK = 2048
CENTRES, SAMPLE = 1024, 8192  # at most, over all labels
CELL = ["kind", "cell"]
FIRST_ID = -(2**63)


def units(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    out = np.stack(vectors.to_numpy()).astype(np.float64)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Centres among the vectors, each the one furthest from those before."""
    chosen, nearest = [0], vectors @ vectors[0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def centres(points: DataFrame) -> dict[str, np.ndarray]:
    """Centres for the kinds that don't fit in a block, from a sample."""
    large = points.groupBy("kind").count().where(F.col("count") > BLOCK).orderBy(F.desc("count"), "kind").limit(CENTRES // 2)
    counts = {r["kind"]: r["count"] for r in large.collect()}
    if not counts:
        return {}
    own = points.join(F.broadcast(points.sparkSession.createDataFrame([(k,) for k in counts], "kind string")), "kind")
    sample = own.select("kind", "vector").orderBy(F.xxhash64("node", F.lit("centre"))).limit(SAMPLE).toPandas()
    share = min(1.0, CENTRES / 2 / sum(counts.values()) * BLOCK)
    return {kind: far_apart(units(rows["vector"]), 1 + int(share * counts[kind] / BLOCK)) for kind, rows in sample.groupby("kind")}


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors of equal ``label`` whose cosine, in double
    precision, is at least ``least``.

    Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept`` (whether
    that is the row itself). A vector that is null, empty or all zeros, that holds
    null or non-finite components or has no label links with nothing; nor do
    vectors of different lengths. Rows of equal id are each judged by their
    vector; a null id is the smallest. Other columns are ignored, and an empty
    table gives an empty result.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
    kind = F.concat_ws(":", F.size("embedding"), "label")
    rows = vectors.select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(FIRST_ID)).alias("id"),
        F.when(usable, F.xxhash64(kind, "embedding")).alias("node"),
        kind.alias("kind"),
        F.col("embedding").alias("vector"),
    )
    same = rows.where("node is not null").groupBy("node")
    points = settled(same.agg(F.any_value("kind").alias("kind"), F.any_value("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("id")))
    around = centres(points)

    def deal(batches: Iterator) -> Iterator:
        for batch in batches:
            for kind, own in batch.groupby("kind"):
                cell, angle = np.zeros(len(own), np.int32), np.full(len(own), np.pi)
                if kind in around:
                    apart = angles(units(own["vector"]), around[kind])
                    cell, angle = apart.argmin(axis=1).astype(np.int32), apart.min(axis=1)
                yield own.assign(cell=cell, angle=angle)

    fields = points.select("node", "kind", "vector", "copies")
    dealt = fields.mapInPandas(deal, f"{fields.schema.simpleString()[7:-1]}, cell int, angle double")
    cells = settled(dealt.groupBy(CELL).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.max("angle").alias("radius")))

    # Pairs of cells that may hold a link; cells without a centre are alone.
    near = []
    if around:
        centred = cells.join(F.broadcast(cells.sparkSession.createDataFrame([(k,) for k in around], "kind string")), "kind")
        radius = {(r["kind"], r["cell"]): r["radius"] for r in centred.collect()}
        for own, found in around.items():
            apart, reach = angles(found, found), np.array([radius.get((own, k), -np.inf) for k in range(len(found))])
            pairs = np.nonzero(np.triu(apart <= reach[:, None] + reach + np.arccos(least) + SLACK))
            near += [(own, int(i), int(j)) for i, j in zip(*pairs) if i != j]
    pairs = cells.select(*CELL, F.col("cell").alias("other")).unionByName(cells.sparkSession.createDataFrame(near, "kind string, cell int, other int"))
    pairs = pairs.join(cells.select(*CELL, "blocks"), CELL).join(cells.select("kind", F.col("cell").alias("other"), F.col("blocks").alias("others")), ["kind", "other"])
    pairs = pairs.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumn("against", F.explode(F.sequence(F.when(F.col("cell") == F.col("other"), F.col("block")).otherwise(0), F.col("others") - 1)))
    pairs = pairs.withColumn("task", F.struct("cell", "block", "other", "against"))
    alone = (F.col("cell") == F.col("other")) & (F.col("block") == F.col("against"))
    sides = pairs.select("kind", "task", "cell", "block", F.lit(0).alias("side")).unionByName(
        pairs.where(~alone).select("kind", "task", F.col("other").alias("cell"), F.col("against").alias("block"), F.lit(1).alias("side"))
    )

    def pack(own: pd.DataFrame) -> pd.DataFrame:
        tree, order = plant(units(own["vector"]))
        held = pickle.dumps((tuple(tree), own["node"].to_numpy()[order], own["copies"].to_numpy()[order]))
        return own[["kind", "cell", "block"]].head(1).assign(tree=[held])

    def meet(own: pd.DataFrame) -> pd.DataFrame:
        held = [pickle.loads(x) for x in own.sort_values("side")["tree"]]
        trees, (_, nodes, copies), others = [Tree(*tree) for tree, _, _ in held], held[0], held[-1][2]
        if len(held) > 1:
            nodes = np.concatenate([nodes, held[1][1]])
        partners, group = walk(trees[0], trees[-1], (copies, others), least)
        some = partners > 0
        return pd.DataFrame({"node": nodes[some], "partners": partners[some], "root": nodes[group[some]]})

    block = F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks")).cast("int").alias("block")
    blocks = dealt.join(small_side(cells.select(*CELL, "blocks")), CELL).select(*CELL, block, "node", "vector", "copies")
    blocks = blocks.groupBy("kind", "cell", "block").applyInPandas(pack, "kind string, cell int, block int, tree binary")
    met = settled(blocks.join(small_side(sides), ["kind", "cell", "block"]).groupBy("kind", "task").applyInPandas(meet, "node long, partners long, root long"))

    groups = components(met.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = met.groupBy("node").agg((F.sum("partners") - 1).alias("n_links"))  # each is its own partner once
    named = points.select("node", "id").join(counts, "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("id").alias("smallest"))
    named = named.join(smallest, "root").select("node", "n_links", "smallest")
    out = rows.select("id", "node").join(named, "node", "left").withColumn("smallest", F.coalesce("smallest", "id"))
    known = lambda c: F.when(F.col(c) > FIRST_ID, F.col(c))
    return out.select(
        known("id").alias("vec_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), known("smallest").alias("component_id"), (F.col("id") == F.col("smallest")).alias("kept")
    )

"""A manifest of a document table: one hash that vouches for every row.

Each row's hash is a leaf. The leaves of a language, in order of ``doc_id``, are
hashed eight at a time until one is left, and so are the hashes of the
languages. A row can then be checked against the one hash at the top with the few
hashes beside its path, without the other rows.

Leaves stand in aligned blocks of 512, and a block keeps each of its levels as
one string of hex digests. A node and its siblings are substrings of fixed width
there. What remains of a block, one digest, is a leaf of the next round of
blocks, so no step holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.llm.places import numbered
from docflow.llm.tables import settled

ARITY, LEVELS, DIGEST = 8, 3, 64
BLOCK, RUN = ARITY**LEVELS, ARITY * DIGEST
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(fields: list[Column]) -> Column:
    """The hash of a row: its fields by their length in bytes and value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(level: Column) -> Column:
    """The next level of a block: each run of eight digests hashed."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * RUN + 1, F.lit(RUN)), 256)), "")


def _beside(depth: int) -> Column:
    """What stands before and after a leaf's ancestor in its run. ``at`` is the
    leaf's place in the block, from 0."""
    node = F.floor(F.col("at") / ARITY**depth).cast("int")
    run = F.floor(node / ARITY).cast("int")
    before = (node - run * ARITY) * DIGEST
    level = F.col(f"level{depth}")
    return F.struct(
        F.substring(level, run * RUN + 1, before).alias("before"),
        F.substring(level, run * RUN + before + DIGEST + 1, F.lit(RUN) - before - DIGEST).alias("after"),
    )


def _climb(nodes: DataFrame, most: int, joined: bool) -> DataFrame:
    """``nodes`` (``key``, ``place`` from 1, ``of``, ``digest`` and more) with
    ``path``, the siblings on each level up to the root, ``subroot`` and
    ``root``. ``most``: the nodes of the largest key. ``joined``: whether the
    roots of the keys have been put together under one key."""
    if most == 1 and joined:
        path = F.array().cast("array<struct<before:string,after:string>>")
        return nodes.withColumns({"path": path, "subroot": F.col("digest"), "root": F.col("digest")})
    if most == 1:
        tops = numbered(nodes.select(F.lit("all").alias("all"), F.col("key").alias("own"), "digest"), "all", [F.col("own")])
        tops = tops.select(F.col("all").alias("key"), "place", "of", "digest", "own")
        above = _climb(tops, max([r["of"] for r in tops.select("of").take(1)], default=1), True)
        above = above.select(F.col("own").alias("key"), "path", F.col("digest").alias("subroot"), "root")
        return nodes.join(above, "key")
    rest = [c for c in nodes.columns if c not in ("key", "of")]
    block = F.floor((F.col("place") - 1) / BLOCK).alias("block")
    own = F.array_sort(F.collect_list(F.struct("place", *[c for c in rest if c != "place"])))
    blocks = nodes.groupBy("key", "of", block).agg(own.alias("nodes"))
    blocks = blocks.withColumn("level0", F.array_join("nodes.digest", ""))
    for depth in range(LEVELS):
        # A key's last node on a level is its root and isn't hashed again.
        level = F.col(f"level{depth}")
        blocks = settled(blocks.withColumn(f"level{depth + 1}", F.when(F.col("of") > ARITY**depth, _parents(level)).otherwise(level)))
    tops = blocks.select("key", (F.col("block") + 1).alias("place"), F.ceil(F.col("of") / BLOCK).alias("of"), F.col(f"level{LEVELS}").alias("digest"))
    above = _climb(tops, -(-most // BLOCK), joined).select("key", (F.col("place") - 1).alias("block"), F.col("path").alias("above"), "subroot", "root")
    spread = blocks.join(above, ["key", "block"]).select("*", F.posexplode("nodes").alias("at", "node"))
    beside = [F.when(F.col("of") > ARITY**k, _beside(k)) for k in range(LEVELS)]
    path = F.concat(F.array_compact(F.array(*beside)), "above")
    return spread.select("key", "of", *[F.col("node")[c].alias(c) for c in rest], path.alias("path"), "subroot", "root")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, digest, lambda own, x: F.sha2(F.concat(x["before"], own, x["after"]), 256))


def manifest(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Each document's ``leaf``, its ``path`` (per level, the digests ``before``
    and ``after`` its ancestor), the ``subroot`` of its language and the ``root``.

    ``received`` gives fields as another copy of the table holds them, by name;
    ``received_leaf`` is the hash of that copy's row. Whether that row is the
    same shows in ``folded(received_leaf, path) = root``.

    Leaves cover ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``;
    other columns are ignored. A null field has a mark of its own, unlike an empty
    text. Null languages and ids come first; rows of equal id are ordered by
    their hash. An empty table gives an empty result.
    """
    held = [F.col(c) for c in FIELDS]
    other = [(received or {}).get(c, F.col(c)) for c in FIELDS]
    key = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select(key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"), leaf(held).alias("digest"), leaf(other).alias("received_leaf"))
    placed = numbered(leaves, "key", [F.col("doc_id"), F.col("digest")])
    most = placed.agg(F.max("of")).first()[0] or 1
    done = _climb(placed.select("key", "place", "of", "digest", "doc_id", "received_leaf"), most, False)
    return done.select("doc_id", F.col("digest").alias("leaf"), "received_leaf", "path", "subroot", "root")

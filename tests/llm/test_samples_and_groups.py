"""Drawn documents, the table manifest and near vectors against plain versions
over small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docflow.llm import importance, manifest, vector_groups

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, weight string"


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows() -> list:
    """Invented texts of several lines, some of them shared, and odd ones."""
    rng = random.Random(8)
    lines = [" ".join(rng.choice(["Alpha", "beta", "ça", "x1", "-", "漢字", "delta"]) for _ in range(rng.randint(0, 12))) for _ in range(40)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(0, 9))) for _ in range(1300)]
    texts += [None, "", "\n\n", "one", "Long" * 9000, "word " * 20_000, *texts[:5]]
    langs = ["en"] * 20 + ["de", "fr", None, ""]
    out = [(i * 7 % 4001, t, langs[i % len(langs)], None if i % 9 == 0 else "s", None if i % 11 == 0 else i, "clash", "clash") for i, t in enumerate(texts)]
    return out + [(5000, "the only one", "xx", "s", 1, "clash", "clash")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def buckets(text: str | None) -> list:
    words = WORD.findall(lower(text))
    return [zlib.crc32(" ".join(words[k : k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_drawn_documents_match_a_plain_count(spark, docs, rows, nothing):
    target = ["alpha beta ça", None, "delta x1\ndelta x1 漢字"]
    found = importance.drawn(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    corpus, wanted = (Counter(b for t in texts for b in buckets(t)) for texts in ([r[1] for r in rows], target))
    s_all, t_all = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    want = {}
    for doc_id, text, *_ in rows:
        own = buckets(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        want[doc_id] = (len(WORD.findall(lower(text))), len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score) for r in found} == want and len(found) == len(rows)
    best = sorted((-w[3], i) for i, w in want.items() if w[0] >= 20)
    assert [(r.rank, r.doc_id) for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == [(k + 1, i) for k, (_, i) in enumerate(best[: len(best) * 5 // 100])]
    assert importance.drawn(nothing, nothing).count() == 0


def test_checksums_of_joined_words_match_zlib():
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, 256, n, np.uint8).tobytes() for n in [0, 1, 5, 63, 64, 65, 200, 1000]]
    sums, sizes = np.array([zlib.crc32(t) for t in texts], np.uint32), np.array([len(t) for t in texts])
    for k, text in enumerate(texts):
        own = importance.joined(np.full(len(texts), sums[k]), sums, sizes)
        assert own.tolist() == [zlib.crc32(text + t) for t in texts]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list) -> tuple[str, list]:
    """The root, and each leaf's siblings level by level."""
    level, where, beside = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for k, at in enumerate(where):
            run = level[at // 8 * 8 : at // 8 * 8 + 8]
            beside[k] += run[: at % 8] + run[at % 8 + 1 :]
            where[k] = at // 8
        level = [digest(*level[k : k + 8]) for k in range(0, len(level), 8)]
    return level[0], beside


def test_manifest_matches_a_plain_tree(docs, rows, nothing):
    received = {"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}
    out = manifest.manifest(docs, received)
    out = out.withColumn("folded", manifest.folded(F.col("received_leaf"), F.col("path")))
    found = {r.doc_id: r for r in out.collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_lang: dict = {}
    for doc_id, text, lang, source, n_chars, *_ in sorted(rows):
        by_lang.setdefault(lang, []).append((doc_id, digest(*map(field, (doc_id, source, lang, n_chars, text))), text))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf, _ in by_lang[lang]]) for lang in langs}
    root, above = plain_tree([trees[lang][0] for lang in langs])
    assert len(found) == len(rows) and {r.root for r in found.values()} == {root}
    for k, lang in enumerate(langs):
        for (doc_id, leaf, text), siblings in zip(by_lang[lang], trees[lang][1]):
            r = found[doc_id]
            assert (r.leaf, r.subroot) == (leaf, trees[lang][0])
            assert "".join(x.before + x.after for x in r.path) == "".join(siblings + above[k])
            same = doc_id % 3 > 0 or text is None or text == text.lower()
            assert (r.folded == root) == same
    assert manifest.manifest(nothing).count() == 0


def test_manifest_of_one_row_and_of_repeated_rows(spark):
    one = spark.createDataFrame([(None, None, None, None, None, "", "")], DOCS)
    r = manifest.manifest(one).first()
    assert r.leaf == r.subroot == r.root == digest("-----") and r.path == []
    twice = manifest.manifest(one.union(one)).collect()
    assert [x.root for x in twice] == [digest(r.leaf, r.leaf)] * 2


def plain_links(vectors: dict, least: float) -> dict:
    """Links and smallest reachable id of each vector, from all pairs."""
    fine = {i: np.array(v, float) for i, (v, label) in vectors.items() if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    links: dict = {i: set() for i in vectors}
    for i, x in fine.items():
        for j, y in fine.items():
            if i < j and vectors[i][1] == vectors[j][1] and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links[i].add(j)
                links[j].add(i)
    out: dict = {}
    for i in sorted(vectors):
        reach = [i] if i not in out else []
        while reach:
            j = reach.pop()
            if j not in out:
                out[j] = (len(links[j]), i)
                reach += links[j]
    return out


@pytest.mark.parametrize("block", [2048, 20])
def test_near_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_groups, "BLOCK", block)
    rng = np.random.default_rng(block)
    groups = rng.normal(size=(12, 16))
    make = lambda: groups[min(11, rng.geometric(0.3) - 1)] + rng.normal(size=16) * rng.choice([0.1, 0.2, 0.3])
    vectors = {i: ([float(x) for x in make()], i % 3) for i in range(400)}
    for i in range(400, 440):
        vectors[i] = vectors[7 if i < 430 else i - 400]
    nan, inf = float("nan"), float("inf")
    odd = [(None, 1), ([], 1), ([0.0] * 16, 1), ([nan] * 16, 1), ([inf] + [1.0] * 15, 1), ([None] + [1.0] * 15, 1), (vectors[7][0], None), ([1.0, 1.0], 1), ([2.0, 2.0], 1)]
    vectors |= {440 + k: v for k, v in enumerate(odd)}
    rows = [(i, v, label, "clash", "clash") for i, (v, label) in vectors.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, kind string, node string")
    found = vector_groups.near_vectors(table, 0.93).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == plain_links(vectors, 0.93) and len(found) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert vector_groups.near_vectors(table.limit(0)).count() == 0

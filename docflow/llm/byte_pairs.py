"""Byte-level BPE encoding and decoding, with DuckDB inside each task.

A text is split into words by the tokenizer's pattern. New words of a batch
become rows of (word, place, token), one per byte, and a recursive query joins
neighbours with the merge table: in each turn every word contracts its leftmost
pair of lowest rank, until no pair of it can merge. A text's ids are then its
words' ids in order. Decoding is one ordered aggregation over (text, place, id)
rows joined with the vocabulary.

Spark deals out the texts; a task holds one batch, the merge table and a
bounded memory of words already encoded.
"""

from __future__ import annotations

import base64

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from docflow.llm import text_bytes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words of more bytes than this are encoded by the query for long words.
LONG = 24

# Bytes of text that a task encodes and decodes at a time; a longer text is
# taken by itself.
CHUNK = 500_000

# A state row is a word with its list of tokens; each turn contracts the word's
# leftmost pair of lowest rank.
ENCODE = """
WITH RECURSIVE steps AS (
    SELECT word, list(token ORDER BY place) AS ids, true AS open FROM bytes GROUP BY word
    UNION ALL
    (WITH pairs AS (
        SELECT word, unnest(ids[:-2]) AS first, unnest(ids[2:]) AS second, unnest(range(1, len(ids))) AS place
        FROM steps WHERE open
    ), best AS (
        SELECT word, min(merged::BIGINT * 1048576 + place) AS best
        FROM pairs JOIN merges USING (first, second) GROUP BY word
    )
    SELECT word, CASE WHEN best IS NULL THEN ids
                      ELSE ids[:(best % 1048576) - 1] || [(best // 1048576)::INT] || ids[(best % 1048576) + 2:] END, best IS NOT NULL
    FROM steps LEFT JOIN best USING (word) WHERE open)
)
SELECT word, ids FROM steps WHERE NOT open
"""

# For long words, such as rows of one sign: a state row is a token, and each
# turn contracts all places of the pair, so the turns don't grow with the length.
ENCODE_LONG = """
WITH RECURSIVE steps AS (
    SELECT word, place, token, false AS done FROM bytes
    UNION ALL
    (WITH pairs AS (
        SELECT s.word, s.place, s.token, m.merged
        FROM (SELECT word, place, token, lead(token) OVER (PARTITION BY word ORDER BY place) AS following
              FROM steps WHERE NOT done) s
        LEFT JOIN merges m ON m.first = s.token AND m.second = s.following
    ), lowest AS (
        SELECT *, min(merged) OVER (PARTITION BY word) AS best FROM pairs
    ), runs AS (
        SELECT *, merged IS NOT DISTINCT FROM best AND best IS NOT NULL AS fits,
               place - row_number() OVER (PARTITION BY word, merged IS NOT DISTINCT FROM best ORDER BY place) AS run
        FROM lowest
    ), chosen AS (
        SELECT *, fits AND (row_number() OVER (PARTITION BY word, fits, run ORDER BY place)) % 2 = 1 AS joins
        FROM runs
    ), left_over AS (
        SELECT *, coalesce(lag(joins) OVER (PARTITION BY word ORDER BY place), false) AS taken FROM chosen
    )
    SELECT word, row_number() OVER (PARTITION BY word ORDER BY place), CASE WHEN joins THEN best ELSE token END, best IS NULL
    FROM left_over WHERE NOT taken)
)
SELECT word, list(token ORDER BY place) AS ids FROM steps WHERE done GROUP BY word
"""

DECODE = """
SELECT t.text, string_agg(v.piece, '' ORDER BY t.place) AS piece
FROM tokens t JOIN vocabulary v ON v.id = t.id GROUP BY t.text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes batches of texts by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], most_words: int = 200_000):
        import duckdb
        import pyarrow as pa
        import regex

        self.ranks, self.most_words = ranks, most_words
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB"})
        merges = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        first, second, merged = map(list, zip(*merges)) if merges else ([], [], [])
        table = pa.table({"first": pa.array(first, pa.int32()), "second": pa.array(second, pa.int32()), "merged": pa.array(merged, pa.int32())})
        self._keep("merges", table)
        # A byte is written as the character of the same number, so pieces of
        # broken UTF-8 are text for the aggregation.
        self._keep("vocabulary", pa.table({"id": pa.array(ranks.values(), pa.int32()), "piece": [t.decode("latin1") for t in ranks]}))

    def _keep(self, name: str, table) -> None:
        self.db.register("given", table)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _learn(self, words: list[str]) -> None:
        """Encode words by the merge table and remember them."""
        import numpy as np
        import pyarrow as pa

        as_id = lambda n: int(n).to_bytes(4, "little")
        raw = [w.encode() for w in words]
        rest = []
        for i, b in enumerate(raw):
            if b in self.ranks:
                self.known[words[i]] = as_id(self.ranks[b])
            else:
                rest.append(i)
        of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        long = [i for i in rest if len(raw[i]) > LONG]
        rest = [i for i in rest if len(raw[i]) <= LONG]
        for query, part in [(ENCODE_LONG, long), *((ENCODE, rest[k : k + 20_000]) for k in range(0, len(rest), 20_000))]:
            if not part:
                continue
            lengths = np.array([len(raw[i]) for i in part])
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
            tokens = of_byte[np.frombuffer(b"".join(raw[i] for i in part), np.uint8)]
            self.db.register("bytes", pa.table({"word": np.repeat(np.arange(len(part)), lengths), "place": place, "token": tokens}))
            found = self.db.sql(query).to_arrow_table()
            self.db.unregister("bytes")
            ids = found["ids"].combine_chunks()
            flat, cuts = ids.values.to_numpy().astype("<u4").tobytes(), ids.offsets.to_numpy() * 4
            for n, word in enumerate(found["word"].to_pylist()):
                self.known[words[part[word]]] = flat[cuts[n] : cuts[n + 1]]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.most_words:
            self.known.clear()
        words = [self.split(text) for text in texts]
        self._learn(list(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]

    def decode_all(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that lists of ids stand for."""
        import numpy as np
        import pyarrow as pa

        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        table = pa.table({"text": np.repeat(np.arange(len(ids)), lengths), "place": np.arange(len(flat)), "id": flat})
        self.db.register("tokens", table)
        found = self.db.sql(DECODE).to_arrow_table()
        self.db.unregister("tokens")
        out = [b""] * len(ids)
        for i, piece in zip(found["text"].to_pylist(), found["piece"].to_pylist()):
            out[i] = piece.encode("latin1")
        return out


def tokenized(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """All documents with ``token_ids`` (little-endian unsigned 32-bit ids) and
    ``decoded`` (the bytes that the ids stand for).

    Special tokens' names are ordinary text. A null text counts as empty and
    gives no ids. Columns of these two names in the input are replaced; repeated
    rows are encoded alike, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = docs.drop("token_ids", "decoded")

    def encoded(batches):
        import pyarrow as pa

        own = Codec(shared.value)
        for batch in batches:
            for part in text_bytes.parts(batch.column("text"), CHUNK):
                rows = batch.slice(part.first, part.last - part.first)
                ids = own.encode_all([t or "" for t in rows.column("text").to_pylist()])
                columns = [*rows.columns, pa.array(ids, pa.binary()), pa.array(own.decode_all(ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "token_ids", "decoded"])

    def run(batches):
        yield from encoded(batches)
        # The codec is gone by now; later tasks of this process may not need one.
        text_bytes.release()

    added = [StructField(name, BinaryType()) for name in ("token_ids", "decoded")]
    schema = StructType([*kept.schema.fields, *added])
    return kept.mapInArrow(run, schema)

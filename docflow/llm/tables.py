"""Small shared pieces of the text operators: the word pattern, a size-checked
broadcast and a checkpoint that lives on shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow import session

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """A text's words in order; none for null."""
    return F.coalesce(F.array_remove(F.split(text, SPACE), ""), F.array().cast("array<string>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row.

    An expression used inside a lambda is evaluated again for each element;
    binding it as the element of a one-element array avoids that."""
    return F.element_at(F.transform(F.array(value), body), 1)


def settled(df: DataFrame) -> DataFrame:
    """The frame written once as a table in the cluster's shared checkpoint
    folder, so later steps neither repeat its work nor depend on the executors
    that did it."""
    path = session.scratch_dir(df.sparkSession, "settled")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """A frame to join with: broadcast when it holds at most ``max_rows``
    rows, otherwise left to an ordinary shuffled join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

"""Short numbers in place of text ids, for operators that go over a graph many times.

A loop reads, sends and writes its ids in every round. Numbers take a fraction
of the room of text ids, sums and minima over them need no sorting, and since
no two graphs of a keyed table share one, loops can leave the keys out as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.operators.graph import Graph
from netstats.operators.iterate import RoundStore, materialize


def number_rows(ids: DataFrame, folder: str | None = None) -> DataFrame:
    """``ids`` plus a unique ``number`` that rises in the order of its columns.

    With ``folder`` the numbers are kept there, so that a rerun goes on with the same ones.
    """
    store = RoundStore(folder)
    resumed = store.resume(ids.sparkSession)
    if resumed:
        return resumed[1]
    numbered = ids.orderBy(*ids.columns).withColumn("number", F.monotonically_increasing_id())
    return store.save(numbered, 0, F.lit(False), numbered.columns)[0]


def replace_ends(edges: DataFrame, numbers: DataFrame, keys: list[str]) -> DataFrame:
    """``edges`` with the numbers of ``src`` and ``dst`` in their place."""
    for end in ("src", "dst"):
        named = numbers.select(*keys, F.col("id").alias(end), "number")
        edges = edges.join(named, [*keys, end]).drop(end).withColumnRenamed("number", end)
    return edges


@dataclass(frozen=True)
class Numbered:
    """A graph's ``ids (keys..., id, number)`` and its ``edges (keys..., src, dst)`` between numbers."""
    ids: DataFrame
    edges: DataFrame
    keys: tuple[str, ...] = ()

    def vertices(self) -> DataFrame:
        """``(id)``: all numbers."""
        return self.ids.select(F.col("number").alias("id"))

    def graph(self) -> Graph:
        """The same graph with numbers as ids."""
        return Graph(self.ids.select(*self.keys, F.col("number").alias("id")), self.edges, self.keys)

    def named(self, rows: DataFrame, *columns: str) -> DataFrame:
        """``(keys..., id, ...)``: ``rows`` with ids for the numbers in ``id`` and in the other ``columns``."""
        for column in columns:
            names = self.ids.select(F.col("number").alias(column), F.col("id").alias("_name"))
            rows = rows.join(names, column).drop(column).withColumnRenamed("_name", column)
        own = self.ids.select(*self.keys, F.col("id").alias("_name"), F.col("number").alias("id"))
        others = [c for c in rows.columns if c != "id"]
        return rows.join(own, "id").select(*self.keys, F.col("_name").alias("id"), *others)


def number_graph(g: Graph, folder: str | None = None) -> Numbered:
    """Number the vertices of ``g``, in the order of keys and ids (see ``number_rows``)."""
    ids = number_rows(g.ids(), folder)
    edges = replace_ends(g.edges.select(*g.k, "src", "dst"), ids, g.k)
    return Numbered(ids, materialize(edges.select(*g.k, "src", "dst")), g.keys)


def numbers_beside(store: RoundStore | None) -> str | None:
    """Where a loop that keeps its rounds in a named folder also keeps its numbers."""
    return None if store is None or store.folder is None else f"{store.folder}/numbers"

"""A Merkle manifest: one root digest for a whole collection, and a proof for every row.

Each row's fields give a leaf. The leaves of a source, ordered by id, are hashed
in runs of ``FANOUT`` until one node is left, and these nodes, ordered by
source, are hashed alike into the root. A row's proof lists the other nodes of
its run on every level; with them anyone can fold the row's leaf up to the root.

Proofs are checked as multiproofs. Leaves are taken in blocks of neighbours. A
block works out which nodes its proofs need that its own leaves don't give, the
smallest such set; these are fetched once for the whole block, inner nodes that
proofs share are computed once, and each single proof is then read off locally.

Nulls and odd rows: every null field has its own mark in a leaf, so null and
empty differ. Rows without a source form a source of their own, which comes
first; rows without an id come first in their source. Rows that repeat an id
stand in the order of their leaves, and each has its own place and proof. Extra
columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netstats.operators.iterate import materialize

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS  # leaves whose proofs are expanded together
TOP = -1  # number of the tree over all sources; the sources' own trees count from 0
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 over a row's fields, each with its length in bytes in front; null is ``-``."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``number``, their place from 0 in ``order``, without sorting them in one task."""
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .select("*", F.spark_partition_id().alias("part"), within.alias("within")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    return (placed.join(F.broadcast(starts), "part").withColumn("number", F.col("start") + F.col("within"))
            .drop("part", "within", "start"))


def build_levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels ``(tree, i, size, digest)`` of the trees whose lowest is ``nodes``.

    ``size`` is how many nodes the tree has on the level. Each level holds only
    trees that the one below has not brought down to a single node.
    """
    levels = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        run = F.sort_array(F.collect_list(F.struct("i", "digest")))
        up = (levels[-1].where("size > 1")
              .groupBy("tree", F.expr(f"i DIV {FANOUT}").alias("i"), "size").agg(run.alias("run"))
              .select("tree", "i", F.ceil(F.col("size") / FANOUT).alias("size"),
                      F.sha2(F.array_join("run.digest", ""), 256).alias("digest")))
        levels.append(materialize(up))
        size = -(-size // FANOUT)
    return levels


def level_sizes(size: int) -> list[int]:
    """How many nodes each level of a tree over ``size`` leaves has, the last being one."""
    sizes = [size]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FANOUT))
    return sizes


def missing_nodes(known: np.ndarray, size: int) -> list[tuple[int, int]]:
    """``(level, i)`` of the nodes that the proofs of the leaves ``known`` need beyond these leaves."""
    missing = []
    for level, width in enumerate(level_sizes(size)[:-1]):
        runs = np.unique(known // FANOUT)
        needed = (runs[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        missing += [(level, i) for i in np.setdiff1d(needed[needed < width], known).tolist()]
        known = runs
    return missing


def _digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def complete_levels(leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]
                    ) -> list[dict[int, str]]:
    """The nodes of each level that the proofs of ``leaves`` use, inner ones computed once."""
    levels = [dict(leaves)]
    for level, width in enumerate(level_sizes(size)[:-1]):
        runs = {i // FANOUT for i in levels[level]}
        levels[level].update((i, digest) for (at, i), digest in fetched.items() if at == level)
        levels.append({run: _digest([levels[level][i] for i in range(
            run * FANOUT, min((run + 1) * FANOUT, width))]) for run in runs})
    return levels


def siblings(levels: list[dict[int, str]], i: int, size: int) -> list[tuple[list[str], list[str]]]:
    """For each level below the last, the nodes left and right of leaf ``i``'s ancestor in its run."""
    found = []
    for level, width in enumerate(level_sizes(size)[:-1]):
        start = i - i % FANOUT
        nodes = levels[level]
        found.append(([nodes[j] for j in range(start, i)],
                      [nodes[j] for j in range(i + 1, min(start + FANOUT, width))]))
        i //= FANOUT
    return found


def fold(leaf: str, proof: list[tuple[list[str], list[str]]]) -> str:
    """The root that a leaf and its proof lead to."""
    for left, right in proof:
        leaf = _digest([*left, leaf, *right])
    return leaf


NODES = "tree long, block long, top boolean, level int, i long"


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes to fetch for each ``(tree, size, trees, block)``, from its own tree and the top one."""
    for batch in batches:
        for tree, size, trees, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = missing_nodes(np.arange(block * BLOCK, min((block + 1) * BLOCK, size)), size)
            top = missing_nodes(np.array([tree]), trees)
            rows = [(tree, block, kind, *node) for kind, nodes in ((False, own), (True, top)) for node in nodes]
            yield pa.RecordBatch.from_pylist([dict(zip(
                ("tree", "block", "top", "level", "i"), row, strict=True)) for row in rows], pa.schema(
                [("tree", pa.int64()), ("block", pa.int64()), ("top", pa.bool_()), ("level", pa.int32()),
                 ("i", pa.int64())]))


PROOFS = "doc_id {}, leaf string, subroot string, proof_sha256 string, folded_root string"


def _expand(key: tuple, leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Each leaf's proof from one block's leaves and fetched nodes, folded from its claimed leaf."""
    tree = key[0].as_py()
    size, trees = leaves["size"][0].as_py(), leaves["trees"][0].as_py()
    nodes: tuple[dict, dict] = ({}, {})
    for top, level, i, digest in zip(*(fetched[c].to_pylist() for c in ("top", "level", "i", "digest")),
                                     strict=True):
        nodes[top][level, i] = digest
    at = leaves["i"].to_pylist()
    levels = complete_levels(dict(zip(at, leaves["leaf"].to_pylist(), strict=True)), size, nodes[False])
    subroot = next(iter(levels[-1].values()))
    top_levels = complete_levels({tree: subroot}, trees, nodes[True])
    root, above = next(iter(top_levels[-1].values())), siblings(top_levels, tree, trees)
    proofs, folded = [], []
    for i, claimed in zip(at, leaves["claimed"].to_pylist(), strict=True):
        proof = siblings(levels, i, size) + above
        proofs.append(_digest([digest for sides in proof for side in sides for digest in side]))
        # A leaf that is not contested folds through the very nodes just computed.
        folded.append(root if claimed is None else fold(claimed, proof))
    n = len(at)
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": [subroot] * n,
                     "proof_sha256": proofs, "folded_root": folded})


def manifest(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` for every row of ``docs``.

    ``claimed`` is the text that is checked against the manifest, by default the
    row's own. ``folded_root`` is where the claimed row's leaf and the proof
    lead, and ``verified`` tells whether that is the root.
    """
    leaf = leaf_digest()
    other = F.lit(None).cast("string") if claimed is None else F.nullif(leaf_digest(text=claimed), leaf)
    leaves = numbered(materialize(docs.select("doc_id", "source", leaf.alias("leaf"), other.alias("claimed"))),
                      ["source", "doc_id", "leaf"])
    sources = numbered(leaves.groupBy("source").agg(F.min("number").alias("first"),
                                                    F.count(F.lit(1)).alias("size")), ["source"])
    sources = materialize(sources.select(F.col("source").alias("_source"), F.col("number").alias("tree"),
                                         "first", "size"))
    trees = sources.count()
    leaves = materialize(
        leaves.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "tree", (F.col("number") - F.col("first")).alias("i"), "size", "leaf", "claimed",
                F.lit(trees).cast("long").alias("trees")))
    levels = build_levels(leaves.select("tree", "i", "size", F.col("leaf").alias("digest")))
    subroots = _all_levels(levels).where("size = 1")
    top = build_levels(materialize(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("i"),
                                                   F.lit(trees).cast("long").alias("size"), "digest")))

    root = _all_levels(top).where("size = 1").first()

    # Blocks begin and end with whole runs, so they lack no node of their own tree on the lower levels.
    block = F.expr(f"i DIV {BLOCK}").alias("block")
    wanted = materialize(leaves.select("tree", "size", "trees", block).distinct().mapInArrow(_wanted, NODES))
    held = _all_levels(levels).where(F.col("level") >= BLOCK_LEVELS).unionByName(_all_levels(top)).select(
        F.col("tree").alias("_tree"), F.col("level").alias("_level"), F.col("i").alias("_i"), "digest")
    in_tree = F.when(F.col("top"), F.lit(TOP)).otherwise(F.col("tree"))
    fetched = (wanted.join(held, (in_tree == F.col("_tree")) & (F.col("level") == F.col("_level"))
                           & (F.col("i") == F.col("_i")))
               .select("tree", "block", "top", "level", "i", "digest"))
    proved = (leaves.withColumn("block", block).groupBy("tree", "block")
              .cogroup(fetched.groupBy("tree", "block"))
              .applyInArrow(_expand, PROOFS.format(docs.schema["doc_id"].dataType.simpleString())))
    return proved.select("doc_id", "leaf", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
                         "proof_sha256", "folded_root").withColumn("verified", F.expr("folded_root = root"))


def _all_levels(levels: list[DataFrame]) -> DataFrame:
    """The nodes of ``levels`` in one table, with their ``level``."""
    marked = [df.select("tree", F.lit(n).alias("level"), "i", "size", "digest") for n, df in enumerate(levels)]
    table = marked[0]
    for rest in marked[1:]:
        table = table.unionByName(rest)
    return table
